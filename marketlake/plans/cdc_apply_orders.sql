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
, last AS (
  SELECT TRY_CAST(cols['order_id'] AS BIGINT) AS order_id,
         arg_max({'kind': event_type, 'cols': cols}, (logfile_name, logfile_offset, row_index)) AS l
  FROM ch WHERE table_name = 'shop_orders' AND event_type IN ('insert', 'update', 'delete')
    AND TRY_CAST(cols['order_id'] AS BIGINT) IS NOT NULL GROUP BY 1),
base AS (SELECT DISTINCT ON (order_id) order_id, order_sn, member_id, order_status, order_amount, pay_time FROM shop_orders),
j AS (SELECT coalesce(base.order_id, last.order_id) AS order_id, base.*, last.l
      FROM base FULL OUTER JOIN last ON base.order_id = last.order_id)
SELECT j.order_id,
  CASE WHEN l IS NOT NULL AND map_contains(l.cols, 'order_sn') THEN l.cols['order_sn'] ELSE j.order_sn END AS order_sn,
  CASE WHEN l IS NOT NULL AND map_contains(l.cols, 'member_id') THEN TRY_CAST(l.cols['member_id'] AS BIGINT) ELSE j.member_id END AS member_id,
  CASE WHEN l IS NOT NULL AND map_contains(l.cols, 'order_status') THEN TRY_CAST(l.cols['order_status'] AS INTEGER) ELSE j.order_status END AS order_status,
  CASE WHEN l IS NOT NULL AND map_contains(l.cols, 'order_amount') THEN TRY_CAST(l.cols['order_amount'] AS DECIMAL(10, 2)) ELSE j.order_amount END AS order_amount,
  CASE WHEN l IS NOT NULL AND map_contains(l.cols, 'pay_time') THEN TRY_CAST(l.cols['pay_time'] AS BIGINT) ELSE j.pay_time END AS pay_time
FROM j WHERE l IS NULL OR l.kind != 'delete'
