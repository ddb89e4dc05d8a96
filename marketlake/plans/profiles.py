"""Customer profile jobs: rule tags, scores, the merged tag profile and the
audience searches built on it.

The profile is a long table (member_id, tag_id) kept as a sorted array per
member.  Tag rules and the tag tree come from ``tag_defs`` at run time.
Every job takes (spark, root); ``as_of`` parameters default to the latest
time in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.text import identifier_flags, identifier_kind, mask_id, mask_name
from marketlake.functions.times import date_key, local_date, parse_local
from marketlake.operators import keyed, rules
from marketlake.sources.files import export_delimited
from marketlake.sources.tables import load
from marketlake.workspace import kept, new_folder

# Member attribute behind each rule-matched tag id.
ATTRIBUTE_TAGS = {10: "gender", 12: "job", 13: "politicalface", 14: "marriage", 15: "nationality"}
BIRTH_DECADE_TAG, ZODIAC_TAG = 11, 22
PURCHASE_CYCLE_TAG, PAYMENT_TAG = 16, 17

# Score bands as lower bounds, highest score first (score, bound).
RFM_RECENCY_MAX_DAYS = [(5, 3), (4, 6), (3, 9), (2, 15)]        # days <= bound
RFM_FREQUENCY_MIN = [(5, 200), (4, 150), (3, 100), (2, 50)]     # count >= bound
RFM_MONETARY_MIN = [(5, 200000), (4, 100000), (3, 50000), (2, 10000)]
RFE_RECENCY_MAX_DAYS = [(5, 3), (4, 6), (3, 9), (2, 15)]
RFE_FREQUENCY_MIN = [(5, 400), (4, 300), (3, 200), (2, 100)]
RFE_ENGAGEMENT_MIN = [(5, 250), (4, 230), (3, 210), (2, 200)]

DEFAULT_AUDIENCE = [101, 16]
DEFAULT_SEGMENTS = {1: [(103, "or"), (104, "and"), (126, "or"), (127, "and"), (131, None)]}


def _tags(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "tag_defs")


def _orders(spark: SparkSession, root: str, wanted: Column) -> DataFrame:
    """One row per wanted order; repeats are whole copies, so the filter comes first."""
    return load(spark, root, "shop_orders").where(wanted).dropDuplicates(["order_id"])


def score_at_most(value: Column, bands) -> Column:
    out = F.lit(1)
    for score, bound in reversed(bands):
        out = F.when(value <= bound, F.lit(score)).otherwise(out)
    return out.cast("int")


def score_at_least(value: Column, bands) -> Column:
    out = F.lit(1)
    for score, bound in reversed(bands):
        out = F.when(value >= bound, F.lit(score)).otherwise(out)
    return out.cast("int")


# --- rule tags ---------------------------------------------------------------

def member_attribute_tags(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """(member, tag, value) for the attribute tags, matched on the rule text;
    the tags are also merged into a written profile snapshot."""
    out = attribute_tags(spark, root)
    path = out_dir or new_folder(spark, "member_attribute_tags")
    merge_profile(out.select("member_id", F.col("value_tag_id").alias("tag_id")),
                  spark.createDataFrame([], "member_id long, tag_id long")) \
        .write.mode("overwrite").parquet(f"{path}/profile")
    return out


def member_birth_tags(spark: SparkSession, root: str) -> DataFrame:
    """Birth decade (yyyyMMdd ranges) and zodiac (MMdd ranges, wrapping the
    year end) per member."""
    tags = _tags(spark, root)
    m = load(spark, root, "members").select(F.col("id").alias("member_id"), "birthday")
    m = m.withColumn("_ymd", date_key(F.col("birthday")).cast("long")) \
         .withColumn("_md", (F.month("birthday") * 100 + F.dayofmonth("birthday")).cast("long"))
    dec = rules.range_rule_join(m, "_ymd", rules.range_rules(tags, BIRTH_DECADE_TAG),
                                bucket=10000, out="decade_tag_id")
    zod = rules.range_rule_join(dec, "_md", rules.range_rules(tags, ZODIAC_TAG),
                                bucket=100, wrap_low=101, wrap_high=1231, out="zodiac_tag_id")
    return zod.select("member_id", "birthday", "decade_tag_id", "zodiac_tag_id")


def finished_orders(spark: SparkSession, root: str) -> DataFrame:
    return _orders(spark, root, (F.col("order_status") == 2) & (F.col("finish_time") > 0))


def purchase_cycle_tags(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Days from each member's last finished order to ``as_of`` (epoch s),
    banded by the purchase-cycle rules."""
    fin = finished_orders(spark, root)
    t = F.lit(as_of) if as_of is not None else fin.agg(F.max("finish_time")).scalar()
    per = fin.groupBy("member_id").agg(F.max("finish_time").alias("_last"))
    per = per.select("member_id", local_date(F.timestamp_seconds("_last")).alias("last_finish"))
    per = per.withColumn("days", F.date_diff(local_date(F.timestamp_seconds(t)), F.col("last_finish")).cast("int"))
    banded = rules.range_rule_join(per, "days",
                                   rules.range_rules(_tags(spark, root), PURCHASE_CYCLE_TAG),
                                   bucket=32, out="tag_id")
    return banded.select("member_id", "last_finish", "days", "tag_id")


def _codes(spark: SparkSession, root: str) -> DataFrame:
    code = F.lower(F.trim(F.col("payment_code")))
    return _orders(spark, root, code != "").withColumn("payment_code", code)


def payment_preference_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each member's most used payment method (ties to the smaller code),
    tagged through the payment rules."""
    per = _codes(spark, root).groupBy("member_id", "payment_code").agg(F.count(F.lit(1)).alias("uses"))
    best = per.groupBy("member_id").agg(
        F.min_by(F.struct("payment_code", "uses"), F.struct((-F.col("uses")).alias("u"), "payment_code")).alias("b"))
    best = best.select("member_id", "b.payment_code", "b.uses")
    tagged = rules.match_rule(best, F.col("payment_code"), _tags(spark, root), PAYMENT_TAG, out="tag_id")
    return tagged.select("member_id", "payment_code", "uses", "tag_id")


def latest_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Each member's payment method on its latest order."""
    last = _codes(spark, root).groupBy("member_id").agg(
        F.max_by(F.struct("payment_code", "add_time"), F.struct("add_time", "order_id")).alias("l"))
    return last.select("member_id", "l.payment_code", F.timestamp_seconds("l.add_time").alias("last_used"))


# --- scores ------------------------------------------------------------------

def rfm_scores(spark: SparkSession, root: str, as_of: int | None = None,
               recency=RFM_RECENCY_MAX_DAYS, frequency=RFM_FREQUENCY_MIN,
               monetary=RFM_MONETARY_MIN) -> DataFrame:
    """Recency, frequency and monetary value of finished orders, scored 1-5."""
    fin = finished_orders(spark, root)
    t = F.lit(as_of) if as_of is not None else fin.agg(F.max("finish_time")).scalar()
    per = fin.groupBy("member_id").agg(
        F.max("finish_time").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("order_amount").cast("decimal(20,2)").alias("monetary"))
    per = per.withColumn("recency_days", F.date_diff(local_date(F.timestamp_seconds(t)),
                                                     local_date(F.timestamp_seconds("_last"))).cast("int"))
    return per.select("member_id", "recency_days", "frequency", "monetary",
                      score_at_most(F.col("recency_days"), recency).alias("r_score"),
                      score_at_least(F.col("frequency"), frequency).alias("f_score"),
                      score_at_least(F.col("monetary"), monetary).alias("m_score"))


def rfe_scores(spark: SparkSession, root: str, as_of: str | None = None,
               recency=RFE_RECENCY_MAX_DAYS, frequency=RFE_FREQUENCY_MIN,
               engagement=RFE_ENGAGEMENT_MIN) -> DataFrame:
    """Recency, frequency and engagement of site visits, scored 1-5."""
    log = load(spark, root, "site_log")
    user = F.trim(F.col("global_user_id"))
    ok = parse_local(F.col("log_time")).isNotNull()
    hits = log.where(ok & user.isNotNull() & (user != "")).select(
        user.alias("user_id"), F.to_date(F.substring("log_time", 1, 10)).alias("day"), "loc_url")
    per = hits.groupBy("user_id").agg(F.max("day").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                                      F.count_distinct("loc_url").alias("engagement"))
    if as_of is None:  # written, so that the log is read once
        per = kept(per, "rfe_scores")
        as_of = per.agg(F.max("_last")).first()[0]
    per = per.withColumn("recency_days", F.date_diff(F.lit(as_of).cast("date"), F.col("_last")).cast("int"))
    return per.select("user_id", "recency_days", "frequency", "engagement",
                      score_at_most(F.col("recency_days"), recency).alias("r_score"),
                      score_at_least(F.col("frequency"), frequency).alias("f_score"),
                      score_at_least(F.col("engagement"), engagement).alias("e_score"))


def price_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """PSM = d/n + (D/d)/(R/n) + D/R per member over paid orders; 0 when no
    order was discounted.  Sums stay decimal; the score is formed as one
    fraction and divided once in double."""
    paid = _orders(spark, root, F.col("pay_time") > 0) \
        .withColumn("_c", F.coalesce("coupon_code_value", F.lit(0).cast("decimal(10,2)")))
    per = paid.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_c") > 0).alias("discounted_orders"),
        F.sum("_c").cast("decimal(20,2)").alias("discount_total"),
        F.sum(F.col("paid_amount") + F.col("_c")).cast("decimal(20,2)").alias("receivable_total"))
    n, d = F.col("orders").cast("decimal(20,0)"), F.col("discounted_orders").cast("decimal(20,0)")
    D, R = F.col("discount_total"), F.col("receivable_total")
    num = (d * d * R + D * n * n + D * n * d).cast("double")
    den = (n * d * R).cast("double")
    psm = F.when(F.col("discounted_orders") == 0, F.lit(0.0)).otherwise(num / den)
    return per.withColumn("psm", psm.cast("double"))


# --- profile -----------------------------------------------------------------

def merge_profile(base: DataFrame, new: DataFrame, tags: DataFrame | None = None,
                  replace_siblings: bool = False) -> DataFrame:
    """Merge (member_id, tag_id) rows into one sorted distinct tag set per
    member, skipping nulls.  With ``replace_siblings`` a new tag first drops
    the member's base tags that share its parent."""
    b = base.where(F.col("tag_id").isNotNull()).select("member_id", "tag_id")
    n = new.where(F.col("tag_id").isNotNull()).select("member_id", "tag_id")
    if replace_siblings:
        parents = rules.broadcast_if_small(tags.select(F.col("id").alias("tag_id"), F.col("pid").alias("_pid")))
        new_parents = n.join(parents, "tag_id").select("member_id", "_pid").distinct()
        b = b.join(parents, "tag_id", "left").join(new_parents, ["member_id", "_pid"], "left_anti") \
             .select("member_id", "tag_id")
    return (b.unionByName(n).groupBy("member_id")
            .agg(F.array_sort(F.collect_set("tag_id")).alias("tags")))


def _new_tags(spark: SparkSession, root: str) -> DataFrame:
    birth = member_birth_tags(spark, root)
    return (birth.select("member_id", F.explode(F.array("decade_tag_id", "zodiac_tag_id")).alias("tag_id"))
            .unionByName(purchase_cycle_tags(spark, root).select("member_id", "tag_id"))
            .unionByName(payment_preference_tags(spark, root).select("member_id", "tag_id")))


def attribute_tags(spark: SparkSession, root: str) -> DataFrame:
    m = load(spark, root, "members")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(t).cast("long").alias("tag_id"), F.col(c).cast("string").alias("v"))
        for t, c in ATTRIBUTE_TAGS.items()]))
    facts = m.select(F.col("id").alias("member_id"), pairs.alias("p")).select("member_id", "p.tag_id", "p.v")
    return rules.match_rule(facts, F.col("v"), _tags(spark, root), F.col("tag_id")) \
        .select("member_id", "tag_id", "value_tag_id")


def profile(spark: SparkSession, root: str, replace_siblings: bool = False) -> DataFrame:
    base = attribute_tags(spark, root).select("member_id", F.col("value_tag_id").alias("tag_id"))
    return merge_profile(base, _new_tags(spark, root), _tags(spark, root), replace_siblings)


def profile_merge(spark: SparkSession, root: str, replace_siblings: bool = False,
                  out_dir: str | None = None) -> DataFrame:
    """The merged tag profile, written as a new snapshot."""
    out = out_dir or new_folder(spark, "profile_merge")
    profile(spark, root, replace_siblings).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _profile_rows(spark: SparkSession, root: str, profile_path: str | None = None) -> DataFrame:
    """(member_id, tag_id) rows of the profile: read from a stored snapshot
    (as written by profile_merge) when ``profile_path`` is given, else from a
    new one, so that jobs that use the rows twice build the profile once."""
    prof = spark.read.parquet(profile_path) if profile_path else profile_merge(spark, root)
    return prof.select("member_id", F.explode("tags").alias("tag_id"))


def tag_coverage(spark: SparkSession, root: str, samples: int = 5,
                 profile_path: str | None = None) -> DataFrame:
    """Per tag value: members carrying it, their share of all members, and
    the masked names of the first members by id."""
    rows = _profile_rows(spark, root, profile_path)
    members = load(spark, root, "members")
    total = members.agg(F.count_distinct("id")).scalar()
    per = rows.groupBy("tag_id").agg(F.count_distinct("member_id").alias("users"))
    named = rows.distinct().join(members.select(F.col("id").alias("member_id"), "username"), "member_id", "left")
    w = Window.partitionBy("tag_id").orderBy("member_id")
    first = (named.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= samples)
             .groupBy("tag_id")
             .agg(F.array_sort(F.collect_list(F.struct("member_id", mask_name(F.col("username")).alias("m")))).alias("_s")))
    return (per.join(first, "tag_id")
            .select("tag_id", "users", (F.col("users") / total).cast("double").alias("share"),
                    F.transform("_s", lambda s: s["m"]).alias("samples")))


def user_portraits(spark: SparkSession, root: str, profile_path: str | None = None) -> DataFrame:
    """Each member's value tags with their tag, group and root-to-value path."""
    paths = rules.broadcast_if_small(rules.tag_paths(_tags(spark, root)))
    rows = _profile_rows(spark, root, profile_path).withColumnRenamed("tag_id", "value_tag_id")
    return (rows.join(paths.select(F.col("id").alias("value_tag_id"), "tag_id", "group_id", "path"),
                      "value_tag_id", "left")
            .select("member_id", "value_tag_id", "tag_id", "group_id", "path"))


def _audience_matches(spark: SparkSession, root: str, chosen: list[int],
                      profile_path: str | None = None) -> DataFrame:
    down = rules.broadcast_if_small(rules.descendants(_tags(spark, root), chosen))
    return _profile_rows(spark, root, profile_path).join(down.withColumnRenamed("id", "tag_id"), "tag_id") \
        .select("member_id", "chosen")


def audience_search(spark: SparkSession, root: str, tag_ids=None,
                    profile_path: str | None = None) -> DataFrame:
    """Members having any chosen tag (a parent stands for its descendants)."""
    chosen = list(DEFAULT_AUDIENCE if tag_ids is None else tag_ids)
    return (_audience_matches(spark, root, chosen, profile_path).groupBy("member_id")
            .agg(F.array_sort(F.collect_set("chosen")).alias("matched")))


def audience_match_all(spark: SparkSession, root: str, tag_ids=None,
                       profile_path: str | None = None) -> DataFrame:
    """Members satisfying every chosen tag; an empty list matches nobody."""
    chosen = list(DEFAULT_AUDIENCE if tag_ids is None else tag_ids)
    if not chosen:
        return spark.createDataFrame([], "member_id long")
    return (_audience_matches(spark, root, chosen, profile_path).groupBy("member_id")
            .agg(F.count_distinct("chosen").alias("_k"))
            .where(F.col("_k") == len(set(chosen))).select("member_id"))


def audience_page(spark: SparkSession, root: str, page: int = 1, size: int = 15,
                  tag_ids=None) -> DataFrame:
    """One page of the audience ordered by member id, with positions.

    Each task offers its first rows up to the end of the page; the audience is
    neither sorted nor stored as a whole.
    """
    first = max(0, (page - 1) * size)
    rows = audience_search(spark, root, tag_ids).select("member_id").orderBy("member_id").offset(first).limit(size)
    place = F.row_number().over(Window.orderBy("member_id"))  # of the rows of one page
    return rows.select((place + first).cast("long").alias("pos"), "member_id")


EXPORT_HEADERS = [("member_id", "Member ID"), ("name", "Name"), ("mobile", "Mobile"), ("email", "Email")]


def audience_export(spark: SparkSession, root: str, tag_ids=None, out_dir: str | None = None) -> DataFrame:
    """The audience with masked contacts as CSV with display headers."""
    out = out_dir or new_folder(spark, "audience_export")
    aud = audience_search(spark, root, tag_ids).select("member_id")
    m = load(spark, root, "members").select(F.col("id").alias("member_id"), "username", "mobile", "email")
    rows = aud.join(m, "member_id").select(
        "member_id", mask_name(F.col("username")).alias("name"),
        mask_id(F.col("mobile")).alias("mobile"), mask_id(F.col("email")).alias("email"))
    export_delimited(rows, out, dict(EXPORT_HEADERS))
    back = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).schema(
        "member_id long, name string, mobile string, email string").csv(out)
    return back.select(F.col("member_id"), F.coalesce("name", F.lit("")).alias("name"),
                       F.coalesce("mobile", F.lit("")).alias("mobile"),
                       F.coalesce("email", F.lit("")).alias("email"))


def composite_segments(spark: SparkSession, root: str, segments=None,
                       profile_path: str | None = None) -> DataFrame:
    """Members in segments given as ordered (tag, op) rows where 'or' binds
    tighter than 'and': a member needs a tag from every or-group."""
    segs = DEFAULT_SEGMENTS if segments is None else segments
    rows = []
    for seg_id, items in segs.items():
        group = 1
        for tag, op in items:
            rows.append((int(seg_id), group, int(tag)))
            if op == "and":
                group += 1
    spec = spark.createDataFrame(rows, "segment_id long, grp int, tag_id long")
    need = spec.groupBy("segment_id").agg(F.count_distinct("grp").alias("_need"))
    hit = _profile_rows(spark, root, profile_path).join(F.broadcast(spec), "tag_id")
    return (hit.groupBy("segment_id", "member_id").agg(F.count_distinct("grp").alias("_got"))
            .join(F.broadcast(need), "segment_id").where(F.col("_got") == F.col("_need"))
            .select("segment_id", "member_id"))


def member_masking(spark: SparkSession, root: str) -> DataFrame:
    """Member names and contact ids masked for display, plus an MD5 of the
    mobile."""
    m = load(spark, root, "members")
    return m.select(F.col("id").alias("member_id"), mask_name(F.col("username")).alias("name_masked"),
                    mask_id(F.col("mobile")).alias("mobile_masked"),
                    mask_id(F.col("email")).alias("email_masked"),
                    mask_id(F.col("qq")).alias("qq_masked"),
                    F.md5(F.col("mobile")).alias("md5_mobile"))


def member_identifier_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Format flags and kind of each non-null contact value of a member."""
    m = load(spark, root, "members")
    vals = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))
                               for c in ["mobile", "email", "qq", "username"]]))
    rows = m.select(F.col("id").alias("member_id"), vals.alias("x")) \
            .select("member_id", "x.field", "x.value").where(F.col("value").isNotNull())
    flags = identifier_flags(F.col("value"))
    return rows.select("member_id", "field", "value",
                       *[flags[k].alias("is_" + k) for k in flags],
                       identifier_kind(F.col("value")).alias("kind"))


def members_by_mobile_prefix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Members written to one folder per mobile prefix route, read back."""
    out = out_dir or new_folder(spark, "members_by_mobile_prefix")
    m = load(spark, root, "members").select(F.col("id").alias("member_id"), "mobile")
    p = F.substring("mobile", 1, 3)
    route = F.when(p.isin("135", "136", "137"), p).otherwise(F.lit("other"))
    m.withColumn("route", F.coalesce(route, F.lit("other"))).write.mode("overwrite") \
        .partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("member_id", "mobile", F.col("route").cast("string"))


def profile_merge_columns(spark: SparkSession, root: str) -> DataFrame:
    """Member rows with the latest payment method and RFM scores merged in."""
    base = load(spark, root, "members").select("id", "username", "gender")
    pay = latest_payment_method(spark, root).select(F.col("member_id").alias("id"), "payment_code")
    rfm = rfm_scores(spark, root).select(F.col("member_id").alias("id"), "r_score", "f_score", "m_score")
    patch = pay.join(rfm, "id", "full_outer")
    return keyed.merge_columns(base, patch, "id") \
        .select("id", "username", "gender", "payment_code", "r_score", "f_score", "m_score")
