"""Promotions, seat claims and ticket prices.

A ticket sale request names a show, a list of seats and an optional
promotion code.  Each seat in the list is a *claim*.  These operators decide,
without looking at other requests, what a claim would cost and which static
check it fails; the arrival-order settlement is in :mod:`marquee.operators.ledger`.

Prices follow the stored rule: list price = the seat type's base price; a
percent promotion takes ``list × (1 − amount/100)`` rounded once to cents,
half away from zero (10.05 at 50% is 5.03); a fixed one subtracts the amount;
the result never drops below 0.00.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import norm_code
from marquee.operators.commands import distinct_commands
from marquee.schemas import MONEY, MONEY_SUM
from marquee.sources.tables import load_table, load_tables


def discounted_price(list_price: Column, kind: Column, amount: Column) -> Column:
    """Paid price after a promotion of ``kind`` and ``amount``; list price when there is none."""
    percent = F.round(list_price * (F.lit(100) - amount) / F.lit(100), 2)
    fixed = list_price - amount
    raw = F.when(kind == "percent", percent).when(kind == "fixed", fixed).otherwise(list_price)
    return F.greatest(raw, F.lit(0)).cast(MONEY)


def promo_lookup(promotions: DataFrame) -> DataFrame:
    """One promotion per code (the lowest id when a code repeats)."""
    return (promotions.select(F.col("code").alias("p_code"), F.col("promo_id").alias("p_id"),
                              F.col("kind").alias("p_kind"), F.col("amount").alias("p_amount"),
                              F.col("start_date").alias("p_start"), F.col("end_date").alias("p_end"),
                              F.col("active").alias("p_active"))
            .groupBy("p_code").agg(F.min_by(F.struct("p_id", "p_kind", "p_amount", "p_start", "p_end", "p_active"),
                                            F.col("p_id")).alias("p"))
            .select("p_code", "p.*"))


def resolve_codes(requests: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add ``code``, ``promo_id``, ``promo_kind``, ``promo_amount`` and ``promo_reason`` to requests.

    An absent code (NULL or empty after trimming) means no promotion; an
    unknown one is PROMO_UNKNOWN; one that is inactive or out of date on the
    request's day is PROMO_NOT_VALID (both ends of the range are inclusive).
    """
    code = norm_code(F.col("promo_code"))
    with_code = requests.withColumn("code", F.when(code == "", F.lit(None).cast("string")).otherwise(code))
    joined = with_code.join(promo_lookup(promotions), F.col("code") == F.col("p_code"), "left")
    day = F.to_date("ts")
    reason = (
        F.when(F.col("code").isNull(), F.lit(None).cast("string"))
        .when(F.col("p_id").isNull(), F.lit("PROMO_UNKNOWN"))
        .when(~F.col("p_active") | (day < F.col("p_start")) | (day > F.col("p_end")), F.lit("PROMO_NOT_VALID"))
    )
    return joined.select(
        *[F.col(c) for c in with_code.columns],
        F.col("p_id").alias("promo_id"), F.col("p_kind").alias("promo_kind"),
        F.col("p_amount").alias("promo_amount"), reason.alias("promo_reason"),
    )


def sale_requests(log: DataFrame) -> DataFrame:
    return distinct_commands(log, ("sell_tickets",))


def resolve_promotions(log: DataFrame, promotions: DataFrame) -> DataFrame:
    """(seq, code, promo_id, reason) per ticket sale request."""
    return resolve_codes(sale_requests(log), promotions).select(
        "seq", "code", "promo_id", F.col("promo_reason").alias("reason"))


def valid_promotions(log: DataFrame, promotions: DataFrame) -> DataFrame:
    """For each (code, day) seen in sale requests, the promotion if it is active and in date."""
    code = norm_code(F.col("promo_code"))
    pairs = (sale_requests(log).select(code.alias("code"), F.to_date("ts").alias("day"))
             .filter(F.col("code").isNotNull() & (F.col("code") != "")).distinct())
    joined = pairs.join(promo_lookup(promotions), F.col("code") == F.col("p_code"), "left")
    valid = F.coalesce(F.col("p_active") & (F.col("day") >= F.col("p_start")) & (F.col("day") <= F.col("p_end")),
                       F.lit(False))
    return joined.select(
        "code", "day", valid.alias("valid"),
        F.when(valid, F.col("p_id")).alias("promo_id"),
        F.when(valid, F.col("p_kind")).alias("kind"),
        F.when(valid, F.col("p_amount")).alias("amount"),
    )


def claims(requests: DataFrame) -> DataFrame:
    """One row per element of ``seat_ids`` with its 1-based ``position``; empty lists give none."""
    return requests.select("*", F.posexplode("seat_ids").alias("_pos", "claim_seat")).withColumn(
        "position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def check_claims(claim_rows: DataFrame, shows: DataFrame, seats: DataFrame) -> DataFrame:
    """Add ``seat_reason`` (SHOW_UNKNOWN, SEAT_UNKNOWN, ROOM_MISMATCH or NULL), ``show_room`` and ``seat_type_id``."""
    show_rooms = shows.select(F.col("show_id").alias("_show"), F.col("room_id").alias("show_room"))
    seat_rooms = seats.select(F.col("seat_id").alias("_seat"), F.col("room_id").alias("seat_room"),
                              "seat_type_id", F.col("label").alias("seat_label"))
    joined = (claim_rows.join(show_rooms, F.col("show_id") == F.col("_show"), "left")
              .join(seat_rooms, F.col("claim_seat") == F.col("_seat"), "left"))
    reason = (
        F.when(F.col("_show").isNull(), F.lit("SHOW_UNKNOWN"))
        .when(F.col("_seat").isNull(), F.lit("SEAT_UNKNOWN"))
        .when(F.col("seat_room") != F.col("show_room"), F.lit("ROOM_MISMATCH"))
    )
    return joined.withColumn("seat_reason", reason).drop("_show", "_seat")


def validate_seats(log: DataFrame, shows: DataFrame, seats: DataFrame) -> DataFrame:
    """(seq, position, seat_id, reason) for every seat claimed by a ticket sale request."""
    checked = check_claims(claims(sale_requests(log)), shows, seats)
    return checked.select("seq", "position", F.col("claim_seat").alias("seat_id"), F.col("seat_reason").alias("reason"))


def price_claims(checked: DataFrame, seat_types: DataFrame) -> DataFrame:
    """Add ``list_price`` and ``paid_price`` to claims carrying seat_type_id and a usable promotion."""
    prices = seat_types.select("seat_type_id", "base_price")
    priced = checked.join(prices, "seat_type_id", "left")
    return priced.withColumn("list_price", F.col("base_price").cast(MONEY)).withColumn(
        "paid_price", discounted_price(F.col("list_price"), F.col("use_kind"), F.col("use_amount"))).drop("base_price")


def usable_promotion(resolved: DataFrame) -> DataFrame:
    """``use_promo``/``use_kind``/``use_amount``: the resolved promotion when it is valid, else none."""
    ok = F.col("promo_reason").isNull()
    return (resolved.withColumn("use_promo", F.when(ok, F.col("promo_id")))
            .withColumn("use_kind", F.when(ok, F.col("promo_kind")))
            .withColumn("use_amount", F.when(ok, F.col("promo_amount"))))


def price_tickets(log: DataFrame, shows: DataFrame, seats: DataFrame, seat_types: DataFrame,
                  promotions: DataFrame) -> DataFrame:
    """(seq, position, seat_id, list_price, paid_price, promo_id) for every valid seat claim."""
    resolved = usable_promotion(resolve_codes(sale_requests(log), promotions))
    checked = check_claims(claims(resolved), shows, seats).filter(F.col("seat_reason").isNull())
    return price_claims(checked, seat_types).select(
        "seq", "position", F.col("claim_seat").alias("seat_id"), "list_price", "paid_price",
        F.col("use_promo").alias("promo_id"))


def checkout_quotes(log: DataFrame, shows: DataFrame, seats: DataFrame, seat_types: DataFrame,
                    promotions: DataFrame) -> DataFrame:
    """The checkout screen's quote: distinct in-room seats, labels, subtotal, per-order capped discount, total."""
    resolved = usable_promotion(resolve_codes(sale_requests(log), promotions))
    show_ids = shows.select(F.col("show_id").alias("_sid"))
    requests = resolved.join(show_ids, F.col("show_id") == F.col("_sid"), "left_semi")
    checked = check_claims(claims(requests), shows, seats).filter(F.col("seat_reason").isNull())
    prices = seat_types.select("seat_type_id", "base_price")
    first = (checked.groupBy("seq", "claim_seat")
             .agg(F.min("position").alias("position"), F.first("seat_label").alias("seat_label"),
                  F.first("seat_type_id").alias("seat_type_id"))
             .join(prices, "seat_type_id", "left"))
    per_request = first.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "seat_label"))),
                                 lambda s: s["seat_label"]), ", ").alias("labels"),
        F.sum("base_price").alias("subtotal"),
    )
    quoted = requests.select("seq", "use_kind", "use_amount").join(per_request, "seq", "left")
    subtotal = F.coalesce(F.col("subtotal"), F.lit(0)).cast(MONEY_SUM)
    n = F.coalesce(F.col("n"), F.lit(0))
    raw = (F.when(F.col("use_kind") == "percent", subtotal * F.col("use_amount") / F.lit(100))
           .when(F.col("use_kind") == "fixed", F.col("use_amount") * n)
           .otherwise(F.lit(0)))
    discount = F.round(F.least(raw, subtotal), 2).cast(MONEY_SUM)
    return quoted.select(
        "seq", n.cast("int").alias("seats"), F.coalesce(F.col("labels"), F.lit("")).alias("labels"),
        subtotal.alias("subtotal"), discount.alias("discount"),
        (subtotal - discount).cast(MONEY_SUM).alias("total"),
    )


def ticket_price_audit(tickets: DataFrame, promotions: DataFrame) -> DataFrame:
    """Tickets whose stored paid price does not follow from their list price and promotion."""
    promos = promotions.select(F.col("promo_id").alias("_pid"), F.col("kind").alias("_kind"),
                               F.col("amount").alias("_amount"))
    priced = (tickets.filter(F.col("list_price").isNotNull() & F.col("paid_price").isNotNull())
              .join(promos, F.col("promo_id") == F.col("_pid"), "left"))
    expected = discounted_price(F.col("list_price"), F.col("_kind"), F.col("_amount"))
    return priced.select("ticket_id", "promo_id", "list_price", "paid_price", expected.alias("expected")).filter(
        F.col("paid_price") != F.col("expected"))


def resolve_promotions_job(spark: SparkSession, source: str) -> DataFrame:
    return resolve_promotions(*load_tables(spark, source, "pos_commands", "promotions"))


def valid_promotions_job(spark: SparkSession, source: str) -> DataFrame:
    return valid_promotions(*load_tables(spark, source, "pos_commands", "promotions"))


def validate_seats_job(spark: SparkSession, source: str) -> DataFrame:
    return validate_seats(*load_tables(spark, source, "pos_commands", "shows", "seats"))


def price_tickets_job(spark: SparkSession, source: str) -> DataFrame:
    return price_tickets(*load_tables(spark, source, "pos_commands", "shows", "seats", "seat_types", "promotions"))


def checkout_quotes_job(spark: SparkSession, source: str) -> DataFrame:
    return checkout_quotes(*load_tables(spark, source, "pos_commands", "shows", "seats", "seat_types", "promotions"))


def ticket_price_audit_job(spark: SparkSession, source: str) -> DataFrame:
    return ticket_price_audit(*load_tables(spark, source, "tickets", "promotions"))


# Trimming of Unicode white space, stated for DuckDB's regular expressions.
_TRIM = r"regexp_replace({0}, '^[\x{{0009}}-\x{{000D}}\x{{0020}}\x{{0085}}\x{{00A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}\x{{FEFF}}]+|[\x{{0009}}-\x{{000D}}\x{{0020}}\x{{0085}}\x{{00A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}\x{{FEFF}}]+$', '', 'g')"

RESOLVE_PROMOTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, nullif(upper({_TRIM.format('promo_code')}), '') AS code
           FROM pos_commands WHERE kind = 'sell_tickets'),
p AS (SELECT DISTINCT ON (code) * FROM promotions ORDER BY code, promo_id)
SELECT r.seq, r.code, p.promo_id,
  CASE WHEN r.code IS NULL THEN NULL WHEN p.promo_id IS NULL THEN 'PROMO_UNKNOWN'
       WHEN NOT p.active OR CAST(r.ts AS DATE) < p.start_date OR CAST(r.ts AS DATE) > p.end_date THEN 'PROMO_NOT_VALID'
  END AS reason
FROM r LEFT JOIN p ON p.code = r.code
"""

VALID_PROMOTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT upper({_TRIM.format('promo_code')}) AS code, CAST(ts AS DATE) AS day
           FROM pos_commands WHERE kind = 'sell_tickets'),
p AS (SELECT DISTINCT ON (code) * FROM promotions ORDER BY code, promo_id),
j AS (SELECT r.code, r.day, p.*, coalesce(p.active AND r.day BETWEEN p.start_date AND p.end_date, false) AS ok
      FROM r LEFT JOIN p ON p.code = r.code WHERE r.code IS NOT NULL AND r.code <> '')
SELECT code, day, ok AS valid, CASE WHEN ok THEN promo_id END AS promo_id, CASE WHEN ok THEN kind END AS kind,
       CASE WHEN ok THEN amount END AS amount
FROM j
"""

VALIDATE_SEATS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, show_id, seat_ids FROM pos_commands WHERE kind = 'sell_tickets'),
c AS (SELECT seq, show_id, CAST(generate_subscripts(seat_ids, 1) AS INTEGER) AS position, unnest(seat_ids) AS seat_id FROM r),
sh AS (SELECT DISTINCT ON (show_id) show_id, room_id FROM shows),
st AS (SELECT DISTINCT ON (seat_id) seat_id, room_id FROM seats)
SELECT c.seq, c.position, c.seat_id,
  CASE WHEN sh.show_id IS NULL THEN 'SHOW_UNKNOWN' WHEN st.seat_id IS NULL THEN 'SEAT_UNKNOWN'
       WHEN st.room_id <> sh.room_id THEN 'ROOM_MISMATCH' END AS reason
FROM c LEFT JOIN sh ON sh.show_id = c.show_id LEFT JOIN st ON st.seat_id = c.seat_id
"""

TICKET_PRICE_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT ON (promo_id) * FROM promotions),
e AS (SELECT t.ticket_id, t.promo_id, t.list_price, t.paid_price,
        CAST(greatest(CASE WHEN p.kind = 'percent' THEN round(t.list_price * (100 - p.amount) * 0.01, 2)
                           WHEN p.kind = 'fixed' THEN t.list_price - p.amount
                           ELSE t.list_price END, 0) AS DECIMAL(10,2)) AS expected
      FROM tickets t LEFT JOIN p ON p.promo_id = t.promo_id
      WHERE t.list_price IS NOT NULL AND t.paid_price IS NOT NULL)
SELECT * FROM e WHERE paid_price <> expected
"""

PRICE_TICKETS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, show_id, seat_ids, nullif(upper({_TRIM.format('promo_code')}), '') AS code
           FROM pos_commands WHERE kind = 'sell_tickets'),
p AS (SELECT DISTINCT ON (code) * FROM promotions ORDER BY code, promo_id),
rp AS (SELECT r.*, CASE WHEN p.active AND CAST(r.ts AS DATE) BETWEEN p.start_date AND p.end_date THEN p.promo_id END AS use_id,
              p.kind, p.amount
       FROM r LEFT JOIN p ON p.code = r.code),
c AS (SELECT seq, show_id, use_id, kind, amount, CAST(generate_subscripts(seat_ids, 1) AS INTEGER) AS position,
             unnest(seat_ids) AS seat_id FROM rp)
SELECT c.seq, c.position, c.seat_id, ty.base_price AS list_price,
       CAST(greatest(CASE WHEN c.use_id IS NULL THEN ty.base_price
                          WHEN c.kind = 'percent' THEN round(ty.base_price * (100 - c.amount) * 0.01, 2)
                          WHEN c.kind = 'fixed' THEN ty.base_price - c.amount
                          ELSE ty.base_price END, 0) AS DECIMAL(10,2)) AS paid_price,
       c.use_id AS promo_id
FROM c JOIN shows sh ON sh.show_id = c.show_id JOIN seats st ON st.seat_id = c.seat_id
JOIN seat_types ty ON ty.seat_type_id = st.seat_type_id
WHERE st.room_id = sh.room_id
"""
