-- Table-generating and registered functions: a SQL-defined function and
-- LATERAL VIEW with json_tuple and explode.
CREATE OR REPLACE TEMPORARY FUNCTION tier(v DOUBLE)
  RETURNS STRING
  RETURN CASE WHEN v IS NULL THEN NULL WHEN v >= 10 THEN 'big' ELSE 'small' END;
SELECT e.event_id, x.elem, tier(e.value) AS tier
FROM events e
LATERAL VIEW json_tuple(e.props, 'k', 'j') jt AS jk, jj
LATERAL VIEW explode(
  concat(
    array(jt.jk, jt.jj),
    filter(array(substr(e.event_type, 1, 1), substr(e.event_type, 2, 1), substr(e.event_type, 3, 1)),
           c -> c <> '')
  )
) x AS elem
