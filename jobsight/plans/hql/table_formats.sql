-- The same rows in an ORC table and in a delimited text table, under
-- ${location}, read back from both.
--
-- In the text table backslashes and line breaks are written as \s, \n and \r,
-- so that every row is one line and no text can pass for the null marker \N.
CREATE OR REPLACE TEMPORARY FUNCTION to_line(t STRING) RETURNS STRING
  RETURN replace(replace(replace(t, chr(92), chr(92) || 's'), chr(10), chr(92) || 'n'), chr(13), chr(92) || 'r');
CREATE OR REPLACE TEMPORARY FUNCTION from_line(t STRING) RETURNS STRING
  RETURN replace(replace(replace(t, chr(92) || 'r', chr(13)), chr(92) || 'n', chr(10)), chr(92) || 's', chr(92));
DROP TABLE IF EXISTS events_orc;
DROP TABLE IF EXISTS events_text;
CREATE TABLE events_orc (event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING)
USING orc
LOCATION '${location}/events_orc';
CREATE TABLE events_text (event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING)
USING csv
OPTIONS (
  sep '|', escape '"', nullValue '\\N',
  ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false',
  timestampNTZFormat 'yyyy-MM-dd HH:mm:ss.SSSSSS', positiveInf 'Infinity', negativeInf '-Infinity'
)
LOCATION '${location}/events_text';
INSERT INTO events_orc SELECT event_id, ts, user_id, event_type, value, props FROM events;
INSERT INTO events_text SELECT event_id, ts, user_id, to_line(event_type), value, to_line(props) FROM events;
SELECT 'orc' AS format, event_id, ts, user_id, event_type, value, props FROM events_orc
UNION ALL
SELECT 'text', event_id, ts, user_id, from_line(event_type), value, from_line(props) FROM events_text
