-- What each filter removes per language, for every order of the filters A to E.
with texts as (
    select doc_id, coalesce(lang, '') as part, coalesce(text, '') as text from documents
), split as (
    select *, list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda w: w <> '') as words from texts
), failed as (
    select doc_id, part,
        case when len(words) < 100 then 'A' else '' end
        || case when 100 * len(list_distinct(words)) < 80 * len(words) then 'B' else '' end
        || case when 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) then 'C' else '' end
        || case when regexp_matches(text, '[#$%&*|]') then 'D' else '' end
        || case when exists (select 1 from texts t where t.text = split.text and t.doc_id < split.doc_id) then 'E' else '' end as failed
    from split
), combined as (
    select part, failed, count(*) as n, count(*) filter (quality = 1) as good, count(*) filter (toxic = 1) as toxic
    from failed left join labels using (doc_id) group by part, failed
), letters as (
    select unnest(['A', 'B', 'C', 'D', 'E']) as f
), orders as (
    select a.f || b.f || c.f || d.f || e.f as filter_order from letters a, letters b, letters c, letters d, letters e
    where len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps as (
    select filter_order, step, filter_order[step] as f, left(filter_order, step - 1) as before
    from orders, (select unnest([1, 2, 3, 4, 5]) as step)
), marked as (
    select *, contains(failed, f) as fails, translate(failed, before, '') <> failed as earlier from combined, steps
), counts as (
    select part, filter_order, step::int as step, f,
        coalesce(sum(n) filter (not fails and not earlier), 0)::bigint as kept,
        coalesce(sum(n) filter (fails and not earlier), 0)::bigint as removed,
        coalesce(sum(n) filter (fails and earlier), 0)::bigint as redundant,
        coalesce(sum(n) filter (failed = f), 0)::bigint as unique_fails,
        coalesce(sum(good) filter (fails and not earlier), 0)::bigint as good_lost,
        coalesce(sum(toxic) filter (fails and not earlier), 0)::bigint as toxic_lost
    from marked group by all
)
select * exclude (f), (sum(removed) over (partition by part, f))::bigint as shapley from counts
