WITH e AS (
  SELECT DISTINCT ON (logfile_name, logfile_offset) * FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND len(row_changes) > 0),
r AS (
  SELECT logfile_name, logfile_offset, table_name, lower(event_type) AS event_type,
         unnest(row_changes) AS rc, generate_subscripts(row_changes, 1) - 1 AS row_index
  FROM e),
ch AS (
  SELECT logfile_name, logfile_offset, row_index, table_name, event_type,
         map_from_entries(list_transform(CASE WHEN event_type = 'delete' THEN rc.before_columns ELSE rc.after_columns END,
                          lambda c: {'k': c.name, 'v': CASE WHEN c.is_null THEN NULL ELSE c.value END})) AS cols
  FROM r)
, keys AS (
  SELECT DISTINCT TRY_CAST(cols['id'] AS BIGINT) AS id FROM ch
  WHERE table_name = 'members' AND event_type = 'delete' AND TRY_CAST(cols['id'] AS BIGINT) IS NOT NULL)
SELECT id, username, mobile, gender FROM members m
WHERE NOT EXISTS (SELECT 1 FROM keys WHERE keys.id = m.id)
