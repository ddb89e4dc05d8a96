WITH e AS (
  SELECT DISTINCT ON (logfile_name, logfile_offset) * FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND len(row_changes) > 0),
r AS (
  SELECT logfile_name, logfile_offset, execute_time, schema_name, table_name, lower(event_type) AS event_type,
         unnest(row_changes) AS rc, CAST(generate_subscripts(row_changes, 1) - 1 AS INTEGER) AS row_index
  FROM e)
SELECT logfile_name, logfile_offset, row_index, execute_time, schema_name, table_name, event_type,
       map_from_entries(list_transform(CASE WHEN event_type = 'delete' THEN rc.before_columns ELSE rc.after_columns END,
                        lambda c: {'k': c.name, 'v': CASE WHEN c.is_null THEN NULL ELSE c.value END})) AS columns
FROM r
