"""Ticket sales and cancellations settled in arrival order.

A sale request succeeds or fails whole, and each verdict depends on earlier
verdicts (requests A={1}, B={1,2}, C={2}: A and C win), so no window function
can express it.  The work is split so that only what depends on order is
settled in rounds:

1. Column expressions and joins decide everything that does not depend on
   other requests: the actor, missing fields, the promotion, and per seat in
   list order the show, the seat, the room, the promotion's validity and seats
   repeated within the list.
2. Cancellations are decided by themselves too: the first valid cancellation
   of a ticket that was sold at the start wins, and new tickets cannot be
   cancelled in the same log (their codes are not known yet).  So every seat has
   one moment from which it can be sold: the start of the log, the cancellation
   of its last sold ticket, or never.
3. Requests that want a seat before that moment fail.  Those left compete for
   free seats, first come, first served, in rounds over all shows at once; a show
   that everybody wants is spread over all tasks.

The verdicts are joined back to the priced claims; accepted claims get
new ids above the tickets' high-water mark and unique ``BOL-`` codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.first_come import first_come
from marquee.functions.text import norm_code, utrim
from marquee.operators.commands import authorize, distinct_commands, missing_sale_fields
from marquee.operators.keys import TICKET_PREFIX, TICKET_WIDTH, assign_codes, assign_ids
from marquee.operators.pricing import check_claims, claims, price_claims, resolve_codes, usable_promotion
from marquee.schemas import MONEY_SUM, SCHEMAS
from marquee.session import new_work_dir
from marquee.sources.snapshots import materialize, read_back, write_table
from marquee.sources.tables import load_tables

# The moment from which a seat can be sold if it never becomes free; later than every command.
NEVER = 2 ** 63 - 1

LEDGER_TABLES = ("pos_commands", "tickets", "shows", "seats", "seat_types", "promotions", "employees")


def free_from(sold: DataFrame, cancels: DataFrame | None) -> DataFrame:
    """(show_id, seat_id, since): when each seat ``sold`` at the start can be sold again, given the accepted ``cancels``."""
    held = sold.groupBy("show_id", "seat_id").agg(F.count(F.lit(1)).alias("held"))
    if cancels is None:
        return held.select("show_id", "seat_id", F.lit(NEVER).alias("since"))
    given_up = cancels.groupBy("show_id", "seat_id").agg(F.count(F.lit(1)).alias("given_up"), F.max("seq").alias("last"))
    return held.join(given_up, ["show_id", "seat_id"], "left").select(
        "show_id", "seat_id", F.when(F.col("given_up") >= F.col("held"), F.col("last")).otherwise(NEVER).alias("since"))


def settle_seats(requests: DataFrame, sold: DataFrame, cancels: DataFrame | None = None) -> DataFrame:
    """(seq, seat_reason) for each of ``requests`` (seq, show_id, seats, static_reason), in seq order.

    A request whose ``static_reason`` is set takes no seat; it reports SEAT_TAKEN only if one of its seats is.
    """
    wanted = requests.select("seq", "static_reason", "show_id", F.explode("seats").alias("seat_id"))
    checked = wanted.join(free_from(sold, cancels), ["show_id", "seat_id"], "left").groupBy("seq", "static_reason").agg(
        F.max(F.coalesce(F.col("since") > F.col("seq"), F.lit(False))).alias("taken"),
        F.collect_list(F.struct("show_id", "seat_id")).alias("keys"))
    checked = materialize(checked, "checked-seats")
    held = first_come(checked.where("static_reason is null and not taken").select(F.col("seq").alias("request"), "keys"))
    beaten = (checked.where("not taken").select("seq", F.explode("keys").alias("key")).join(held, "key")
              .where("holder < seq").select("seq", F.lit(True).alias("beaten")).distinct())
    return checked.join(beaten, "seq", "left").select(
        "seq", F.when(F.col("taken") | F.col("beaten"), F.lit("SEAT_TAKEN")).otherwise(F.col("static_reason")).alias("seat_reason"))


# --- static part of sales -------------------------------------------------------------------

def checked_sales(log: DataFrame, shows: DataFrame, seats: DataFrame, seat_types: DataFrame,
                  promotions: DataFrame, employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests with request_reason, priced claims with their static reason) of the ticket sale requests."""
    reqs = authorize(distinct_commands(log, ("sell_tickets",)), employees)
    reqs = usable_promotion(resolve_codes(reqs, promotions))
    request_reason = (
        F.when(F.col("auth_reason").isNotNull(), F.col("auth_reason"))
        .when(missing_sale_fields(F.col("show_id"), F.col("seat_ids"), F.col("buyer")), F.lit("MISSING_FIELD"))
        .when(F.col("promo_reason") == "PROMO_UNKNOWN", F.lit("PROMO_UNKNOWN"))
    )
    reqs = reqs.withColumn("request_reason", request_reason)
    cl = check_claims(claims(reqs.filter(F.col("request_reason").isNull())), shows, seats)
    static = F.coalesce(
        F.col("seat_reason"),
        F.when(F.col("promo_reason") == "PROMO_NOT_VALID", F.lit("PROMO_NOT_VALID")),
        F.when(F.array_position("seat_ids", F.col("claim_seat")) < F.col("position"), F.lit("SEAT_TAKEN")),
    )
    priced = price_claims(cl.withColumn("static", static), seat_types)
    return reqs, priced


def sale_summaries(priced: DataFrame) -> DataFrame:
    """Per request: the seats to check (claims before the first static failure), that failure, ticket count, total."""
    per_req = priced.groupBy("seq", "show_id").agg(
        F.min(F.when(F.col("static").isNotNull(), F.col("position"))).alias("q"),
        F.array_sort(F.collect_list(F.struct("position", "claim_seat", "static"))).alias("cl"),
        F.count(F.lit(1)).cast("int").alias("n_claims"),
        F.sum("paid_price").cast(MONEY_SUM).alias("claims_total"),
    )
    before_q = F.filter("cl", lambda c: F.col("q").isNull() | (c["position"] < F.col("q")))
    return per_req.select(
        "seq", "show_id", "n_claims", "claims_total",
        F.transform(before_q, lambda c: c["claim_seat"]).alias("checked_seats"),
        F.try_element_at(F.filter("cl", lambda c: c["position"] == F.col("q")), F.lit(1))["static"].alias("static_reason"),
    )


# --- cancellations ---------------------------------------------------------------------------

def code_lookup(tickets: DataFrame) -> DataFrame:
    """One ticket per code, preferring a sold one, then the lowest id."""
    return (tickets.filter(F.col("code").isNotNull())
            .select(F.col("code").alias("t_code"),
                    F.struct((F.col("status") != "sold").alias("_cancelled"), "ticket_id", "show_id", "seat_id",
                             "status").alias("t"))
            .groupBy("t_code").agg(F.min("t").alias("t"))
            .select("t_code", F.col("t.ticket_id").alias("t_ticket"), F.col("t.show_id").alias("t_show"),
                    F.col("t.seat_id").alias("t_seat"), F.col("t.status").alias("t_status")))


def cancel_verdicts(log: DataFrame, tickets: DataFrame, employees: DataFrame) -> DataFrame:
    """(seq, request_id, accepted, reason, ticket_id, show_id, seat_id) for every cancellation request.

    The first valid request naming a ticket sold at the start cancels it; any
    later one is NOT_CANCELLABLE, as is a code that names no ticket or a
    cancelled one.
    """
    reqs = authorize(distinct_commands(log, ("cancel_ticket",)), employees)
    joined = reqs.withColumn("ncode", norm_code(F.col("code"))).join(
        code_lookup(tickets), F.col("ncode") == F.col("t_code"), "left")
    reason = (
        F.when(F.col("auth_reason").isNotNull(), F.col("auth_reason"))
        .when(F.col("code").isNull() | (F.col("code") == ""), F.lit("MISSING_FIELD"))
        .when(F.col("t_code").isNull() | (F.col("t_status") != "sold"), F.lit("NOT_CANCELLABLE"))
    )
    staged = joined.withColumn("r0", reason)
    first = (staged.filter(F.col("r0").isNull()).groupBy("t_ticket").agg(F.min("seq").alias("first_seq")))
    out = staged.join(first, "t_ticket", "left")
    final = F.coalesce(F.col("r0"), F.when(F.col("seq") != F.col("first_seq"), F.lit("NOT_CANCELLABLE")))
    return out.select(
        "seq", "request_id", final.isNull().alias("accepted"), final.alias("reason"),
        F.when(final.isNull(), F.col("t_ticket")).alias("ticket_id"),
        F.col("t_show").alias("show_id"), F.col("t_seat").alias("seat_id"),
    )


def apply_cancellations(tickets: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Tickets with the accepted cancellations' status set to cancelled."""
    done = verdicts.filter("accepted").select(F.col("ticket_id").alias("_cancel")).distinct()
    return tickets.join(done, F.col("ticket_id") == F.col("_cancel"), "left").withColumn(
        "status", F.when(F.col("_cancel").isNotNull(), F.lit("cancelled")).otherwise(F.col("status"))
    ).drop("_cancel")


# --- the settlement --------------------------------------------------------------------------

def settle(log: DataFrame, tickets: DataFrame, shows: DataFrame, seats: DataFrame, seat_types: DataFrame,
           promotions: DataFrame, employees: DataFrame, with_cancellations: bool) -> dict[str, DataFrame]:
    """Settle the log's ticket sales (and, if asked, cancellations) in seq order against ``tickets``.

    Returns ``sales`` (per sale request), ``cancels`` (per cancellation, when
    applied), ``claims`` (priced claims of accepted sales) and ``tickets``
    (the table afterwards, new tickets included).
    """
    reqs, priced = checked_sales(log, shows, seats, seat_types, promotions, employees)
    priced = materialize(priced.select(
        "seq", "position", "claim_seat", "show_id", "actor_id", "buyer", "list_price", "paid_price",
        "use_promo", "ts", "static"), "priced-claims")
    reqs = materialize(reqs.select("seq", "request_id", "request_reason"), "sale-requests")
    summaries = materialize(sale_summaries(priced), "sale-summaries")
    cancels = materialize(cancel_verdicts(log, tickets, employees), "cancel-verdicts") if with_cancellations else None
    settled = settle_seats(
        summaries.where(F.size("checked_seats") > 0).select("seq", "show_id", F.col("checked_seats").alias("seats"), "static_reason"),
        tickets.where("status = 'sold'"), cancels.where("accepted") if with_cancellations else None)
    verdicts = (reqs.select("seq", "request_id", "request_reason")
                .join(summaries.select("seq", "n_claims", "claims_total", "checked_seats", "static_reason"), "seq", "left")
                .join(settled, "seq", "left"))
    reason = F.coalesce(
        F.col("request_reason"),
        F.when(F.size("checked_seats") > 0, F.col("seat_reason")).otherwise(F.col("static_reason")),
    )
    accepted = reason.isNull()
    sales = verdicts.select(
        "seq", "request_id", accepted.alias("accepted"), reason.alias("reason"),
        F.when(accepted, F.col("n_claims")).otherwise(F.lit(0)).cast("int").alias("tickets"),
        F.when(accepted, F.col("claims_total")).otherwise(F.lit(0)).cast(MONEY_SUM).alias("paid_total"),
    )
    # Every written table and the rounds that draw ids and codes read the verdicts, so they are computed once.
    sales = materialize(sales, "sale-verdicts")
    won = priced.join(sales.filter("accepted").select("seq"), "seq", "left_semi").drop("static")
    base = apply_cancellations(tickets, cancels) if cancels is not None else tickets
    return {"sales": sales, "cancels": cancels, "claims": won, "tickets_before": base}


def new_ticket_rows(won: DataFrame, existing: DataFrame) -> DataFrame:
    """Ticket rows for accepted claims: new ids in (seq, position) order and unique BOL- codes."""
    rows = won.select("seq", "position", F.col("claim_seat").alias("seat_id"), "show_id", "actor_id", "buyer",
                      "list_price", "paid_price", F.col("use_promo").alias("promo_id"), "ts")
    with_ids = assign_ids(rows, ["seq", "position"], existing, "ticket_id")
    with_ids = materialize(with_ids, "new-ticket-ids")
    coded = assign_codes(with_ids.select("seq", "position"), ["seq", "position"], existing,
                         TICKET_PREFIX, TICKET_WIDTH, "ticket")
    return with_ids.join(coded, ["seq", "position"]).select(
        "ticket_id", "code", "show_id", "seat_id", F.col("actor_id").alias("employee_id"),
        utrim(F.col("buyer")).alias("buyer"), "list_price", "paid_price", "promo_id",
        F.col("ts").alias("issued_at"), F.lit("sold").alias("status"))


def write_results(spark: SparkSession, job: str, tables: dict[str, DataFrame], verdict_name: str) -> DataFrame:
    """Write result tables under one new folder; return the verdict table read back."""
    folder = new_work_dir(spark, job)
    for name, df in tables.items():
        write_table(df, folder, name)
    if verdict_name in SCHEMAS:
        return read_back(spark, folder, verdict_name)
    return spark.read.parquet(f"{folder}/{verdict_name}.parquet")


def sell_tickets(log, tickets, shows, seats, seat_types, promotions, employees) -> dict[str, DataFrame]:
    out = settle(log, tickets, shows, seats, seat_types, promotions, employees, with_cancellations=False)
    out["tickets"] = out["tickets_before"].unionByName(new_ticket_rows(out["claims"], tickets))
    return out


def replay_seat_ledger_verdicts(log, tickets, shows, seats, seat_types, promotions, employees) -> dict[str, DataFrame]:
    """Settle sales and cancellations together; verdicts per command, without new ids or codes yet."""
    out = settle(log, tickets, shows, seats, seat_types, promotions, employees, with_cancellations=True)
    sales = out["sales"].select("seq", F.lit("sell_tickets").alias("kind"), "accepted", "reason", "tickets",
                                "paid_total")
    cancels = out["cancels"].select("seq", F.lit("cancel_ticket").alias("kind"), "accepted", "reason",
                                    F.when(F.col("accepted"), 1).otherwise(0).cast("int").alias("tickets"),
                                    F.lit(0).cast(MONEY_SUM).alias("paid_total"))
    out["verdicts"] = sales.unionByName(cancels)
    return out


def replay_seat_ledger(log, tickets, shows, seats, seat_types, promotions, employees,
                       known_tickets: DataFrame | None = None) -> dict[str, DataFrame]:
    """The settled ledger with its new tickets; ids and codes avoid all ``known_tickets``, deleted ones included."""
    out = replay_seat_ledger_verdicts(log, tickets, shows, seats, seat_types, promotions, employees)
    out["tickets"] = out["tickets_before"].unionByName(new_ticket_rows(
        out["claims"], tickets if known_tickets is None else known_tickets))
    return out


def sell_tickets_job(spark: SparkSession, source: str) -> DataFrame:
    """Settle the ticket sale requests and write the new tickets table and the rejections."""
    out = sell_tickets(*load_tables(spark, source, *LEDGER_TABLES))
    sales = out["sales"]
    return write_results(spark, "sell-tickets", {
        "sales": sales, "rejected": sales.filter(~F.col("accepted")), "tickets": out["tickets"]}, "sales")


def cancel_tickets_job(spark: SparkSession, source: str) -> DataFrame:
    """Apply the cancellation requests and write the updated tickets table and the rejections."""
    log, tickets, employees = load_tables(spark, source, "pos_commands", "tickets", "employees")
    verdicts = materialize(cancel_verdicts(log, tickets, employees).select(
        "seq", "request_id", "accepted", "reason", "ticket_id"), "cancel-verdicts")
    return write_results(spark, "cancel-tickets", {
        "cancels": verdicts, "rejected": verdicts.filter(~F.col("accepted")),
        "tickets": apply_cancellations(tickets, verdicts)}, "cancels")


def replay_seat_ledger_job(spark: SparkSession, source: str) -> DataFrame:
    """Settle sales and cancellations together and write the resulting tickets table and rejections."""
    out = replay_seat_ledger(*load_tables(spark, source, *LEDGER_TABLES))
    verdicts = out["verdicts"]
    return write_results(spark, "seat-ledger", {
        "verdicts": verdicts, "rejected": verdicts.filter(~F.col("accepted")), "tickets": out["tickets"]}, "verdicts")
