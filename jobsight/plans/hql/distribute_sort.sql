-- DISTRIBUTE BY / SORT BY: each key's rows land in one file, sorted.
INSERT OVERWRITE DIRECTORY '${location}'
USING parquet
SELECT l_orderkey, l_linenumber, l_quantity
FROM lineitem
DISTRIBUTE BY l_orderkey
SORT BY l_orderkey, l_linenumber
