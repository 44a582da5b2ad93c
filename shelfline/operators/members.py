"""Checked bulk registration of new members from the member change log.

Every check but one looks at a row alone: required columns, the email pattern, text
lengths and the status domain. The exception is the unique email: a new email may not
equal (ignoring case and accents) an existing member's, nor that of an earlier insert
that was accepted. Since an insert's acceptance depends only on its own checks and on
earlier inserts of the same email, the first insert per email that passes everything
else is the one accepted, and every later insert of that email is a duplicate. That is
a grouped ``min`` per folded email, so a popular address never gathers in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import canonical_status, folded
from shelfline.functions.ordering import previous_within, sum_before, width_bucket
from shelfline.model import EMAIL_PATTERN, MEMBER_STATUSES, MSG_INVALID_EMAIL, SCHEMAS, TEXT_LIMITS
from shelfline.operators.integrity import apply_defaults, distinct_changes, id_base
from shelfline.operators.transitions import NEVER, SEQ_BUCKET, audit_member_status
from shelfline.session import shared_dir

REQUIRED = ("first_name", "last_name", "email", "membership_date")


def reasons_of(checks: list[tuple[str, Column]]) -> Column:
    """All failing checks' names, sorted ascending; empty when every check passes."""
    failing = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.array_sort(F.filter(failing, lambda x: x.isNotNull()))


def member_row_checks(check_pattern: bool) -> list[tuple[str, Column]]:
    """Checks of one member row: required columns, email pattern (optional), lengths, status."""
    checks = [(f"missing {c}", F.col(c).isNull()) for c in REQUIRED]
    if check_pattern:
        checks.append((MSG_INVALID_EMAIL, F.col("email").isNotNull() & ~F.col("email").rlike(EMAIL_PATTERN)))
    checks += [(f"too long {c}", F.length(F.col(c)) > n) for c, n in TEXT_LIMITS["members"].items()]
    status = F.col("membership_status")
    checks.append(("bad status", status.isNotNull() & canonical_status(status, MEMBER_STATUSES).isNull()))
    return checks


@dataclass
class RegisterResult:
    answers: DataFrame  # seq, accepted, member_id, reasons
    new_members: DataFrame
    rejected: DataFrame  # table_name, seq, reasons


def register_members(member_updates: DataFrame, members: DataFrame) -> RegisterResult:
    """Register the inserts of the member change log; see the module docstring.

    New ids are an offset plus ``seq``: above every existing id, increasing with ``seq``
    and the same on every run. ``created_at`` is the insert's ``changed_at``.
    """
    inserts = distinct_changes(member_updates.where(F.lower(F.col("op")) == "insert"))
    checked = inserts.select("*", reasons_of(member_row_checks(check_pattern=True)).alias("__static"))
    keyed = checked.withColumn("__key", folded("email"))
    # Stored emails are narrowed to the batch's emails before the distinct, so a small
    # batch is broadcast and the members table is filtered where it is read.
    wanted = keyed.where(F.col("__key").isNotNull()).select("__key").distinct()
    taken = (
        members.where(F.col("email").isNotNull())
        .select(folded("email").alias("__key"))
        .join(wanted, "__key", "left_semi")
        .distinct()
    )
    fresh = keyed.join(taken.withColumn("__taken", F.lit(True)), "__key", "left")
    winners = (
        fresh.where((F.size("__static") == 0) & F.col("__taken").isNull() & F.col("__key").isNotNull())
        .groupBy("__key")
        .agg(F.min("seq").alias("__winner"))
    )
    judged = fresh.join(winners, "__key", "left")
    duplicate = F.col("__taken").isNotNull() | F.coalesce(F.col("seq") > F.col("__winner"), F.lit(False))
    reasons = F.array_sort(
        F.concat(F.col("__static"), F.when(duplicate, F.array(F.lit("duplicate email"))).otherwise(F.array()))
    )
    judged = judged.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
    base = id_base(members, "member_id", inserts)
    new_id = F.when(F.col("accepted"), (F.lit(base) + F.col("seq")).cast("long"))
    answers = judged.select("seq", "accepted", new_id.alias("member_id"), "reasons")
    accepted = judged.where(F.col("accepted")).withColumn(
        "membership_status", canonical_status(F.col("membership_status"), MEMBER_STATUSES)
    )
    new_members = (
        apply_defaults(accepted.drop("member_id"), "members", F.col("changed_at"))
        .withColumn("member_id", (F.lit(base) + F.col("seq")).cast("long"))
        .drop("seq")
    )
    rejected = judged.where(~F.col("accepted")).select(F.lit("member_updates").alias("table_name"), "seq", "reasons")
    return RegisterResult(answers, new_members, rejected)


# Reference SQL for the answers, for checking the Spark plan on small tables.
REGISTER_MEMBERS_SQL = """
WITH ins AS (
    SELECT DISTINCT * FROM member_updates WHERE lower(op) = 'insert'
), checked AS (
    SELECT seq, lower(strip_accents(email)) AS k,
           list_filter([
               CASE WHEN first_name IS NULL THEN 'missing first_name' END,
               CASE WHEN last_name IS NULL THEN 'missing last_name' END,
               CASE WHEN email IS NULL THEN 'missing email' END,
               CASE WHEN membership_date IS NULL THEN 'missing membership_date' END,
               CASE WHEN email IS NOT NULL
                         AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}')
                    THEN 'Invalid email format' END,
               CASE WHEN length(first_name) > 50 THEN 'too long first_name' END,
               CASE WHEN length(last_name) > 50 THEN 'too long last_name' END,
               CASE WHEN length(email) > 100 THEN 'too long email' END,
               CASE WHEN length(phone) > 15 THEN 'too long phone' END,
               CASE WHEN membership_status IS NOT NULL
                         AND lower(membership_status) NOT IN ('active', 'inactive', 'suspended')
                    THEN 'bad status' END
           ], lambda x: x IS NOT NULL) AS static_reasons
    FROM ins
), taken AS (
    SELECT DISTINCT lower(strip_accents(email)) AS k FROM members WHERE email IS NOT NULL
), winners AS (
    SELECT k, min(seq) AS winner FROM checked
    WHERE len(static_reasons) = 0 AND k IS NOT NULL AND k NOT IN (SELECT k FROM taken)
    GROUP BY k
), judged AS (
    SELECT c.seq,
           list_sort(CASE WHEN c.k IN (SELECT k FROM taken) OR c.seq > w.winner
                          THEN list_append(c.static_reasons, 'duplicate email')
                          ELSE c.static_reasons END) AS reasons
    FROM checked c LEFT JOIN winners w ON w.k = c.k
)
SELECT seq, len(reasons) = 0 AS accepted,
       CASE WHEN len(reasons) = 0 THEN
           (SELECT coalesce(max(member_id), 0) FROM members) - (SELECT min(seq) FROM ins) + 1 + seq END
           AS member_id,
       reasons
FROM judged
"""


# --- checked updates -------------------------------------------------------------------

UPDATE_COLUMNS = ("first_name", "last_name", "email", "phone", "address", "membership_date", "membership_status")


@dataclass
class UpdateResult:
    answers: DataFrame  # seq, member_id, accepted, reasons
    members: DataFrame
    audit: DataFrame  # new audit rows
    rejected: DataFrame  # table_name, seq, reasons


def _email_clashes(rows: DataFrame, members: DataFrame, accepted: DataFrame) -> DataFrame:
    """``seq`` of the rows whose email another member holds just before that row.

    Holding is counted with events on the folded email: a member's stored email holds
    from the start; an accepted update at ``seq`` releases the member's previous email and
    takes the new one. The holders of an email just before ``seq`` are the sum of its
    earlier events (:func:`~shelfline.functions.ordering.sum_before`); the row's own member
    is taken out with the same sum per (member, email).
    """
    # Only emails the batch asks about or moves to matter, and only stored rows of members
    # holding such an email or moving away from theirs; semi-joins against those small sets
    # keep each pass proportional to the batch rather than to the members table.
    keys = (
        rows.select(folded("email").alias("key"))
        .unionByName(accepted.select(folded("email").alias("key")))
        .where(F.col("key").isNotNull())
        .distinct()
    )
    movers = accepted.select("member_id").distinct()
    every_stored = members.select(
        "member_id", F.lit(NEVER).cast("long").alias("seq"), folded("email").alias("key")
    ).where(F.col("key").isNotNull())
    stored = (
        every_stored.join(keys, "key", "left_semi")
        .unionByName(every_stored.join(movers, "member_id", "left_semi"))
        .dropDuplicates(["member_id"])
    )
    images = stored.unionByName(accepted.select("member_id", "seq", folded("email").alias("key")))
    walked = previous_within(images, ["member_id"], "seq", width_bucket("seq", SEQ_BUCKET), ["key"])
    events = walked.select("member_id", "seq", "key", F.lit(1).alias("delta")).where(F.col("key").isNotNull())
    events = events.unionByName(
        walked.where(F.col("prev_key").isNotNull()).select(
            "member_id", "seq", F.col("prev_key").alias("key"), F.lit(-1).alias("delta")
        )
    )
    points = rows.where(F.col("email").isNotNull()).select(
        "member_id", "seq", folded("email").alias("key"), F.lit(0).alias("delta")
    )
    timeline = events.withColumn("__is_point", F.lit(0)).unionByName(points.withColumn("__is_point", F.lit(1)))
    # At one seq, a row is judged before the change it makes: points sort first.
    timeline = timeline.withColumn("__phase", 1 - F.col("__is_point"))
    order = ["seq", "__phase", "member_id"]
    bucket = width_bucket("seq", SEQ_BUCKET)
    holders = sum_before(timeline, ["key"], order, bucket, "delta", "__holders")
    own = sum_before(timeline, ["key", "member_id"], ["seq", "__phase"], bucket, "delta", "__own")
    judged = holders.where(F.col("__is_point") == 1).select("seq", "__holders").join(
        own.where(F.col("__is_point") == 1).select("seq", "__own"), "seq", "inner"
    )
    return judged.where(F.col("__holders") - F.col("__own") > 0).select("seq")


def _checkpointed(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the session's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def update_members(
    member_updates: DataFrame, members: DataFrame, audit: DataFrame, materialise=None
) -> UpdateResult:
    """Apply update rows of the member change log by key, with checks; see below.

    Rows of one member apply in ``seq`` order. A row is rejected for an unknown member, a
    missing required column, a status outside the domain, an over-long text, or an email
    that (ignoring case and accents) another member holds at that point. Every check but
    the last looks at the row alone. The last depends on which earlier rows were accepted,
    and acceptance depends on it in turn, so it is found by iteration: start from the rows
    passing the other checks, find clashes against the emails they would give, and repeat
    with the rows that still pass until nothing changes. A row's clash only depends on
    earlier rows, so every pass fixes at least the earliest row still in doubt and the
    fixed point is the one a sequential walk gives. ``materialise(df, name)`` stores each
    pass's accepted set so the lineage does not grow with the passes (default: a reliable
    checkpoint in the session's shared folder).
    """
    keep = materialise or _checkpointed
    rows = distinct_changes(member_updates.where(F.lower(F.col("op")) == "update"))
    known = members.select("member_id", F.lit(True).alias("__known"))
    checks = [("unknown member", F.col("__known").isNull()), *member_row_checks(check_pattern=False)]
    checked = keep(rows.join(known, "member_id", "left").withColumn("__static", reasons_of(checks)), "checked")
    passing = checked.where(F.size("__static") == 0)

    accepted = keep(passing.select("seq"), "accepted_0")
    n_accepted = accepted.count()
    step = 0
    while True:
        step += 1
        candidates = passing.join(accepted, "seq", "left_semi")
        clashes = _email_clashes(checked, members, candidates)
        new_accepted = keep(passing.select("seq").join(clashes, "seq", "left_anti"), f"accepted_{step}")
        n_new = new_accepted.count()
        if n_new == n_accepted and accepted.join(new_accepted, "seq", "left_anti").isEmpty():
            break
        accepted, n_accepted = new_accepted, n_new

    duplicate = clashes.withColumn("__dup", F.lit(True))
    judged = checked.join(duplicate, "seq", "left").withColumn(
        "reasons",
        F.array_sort(
            F.concat(F.col("__static"), F.when(F.col("__dup"), F.array(F.lit("duplicate email"))).otherwise(F.array()))
        ),
    )
    judged = keep(judged.withColumn("accepted", F.size("reasons") == 0), "judged")
    answers = judged.select("seq", "member_id", "accepted", "reasons")
    good = judged.where(F.col("accepted")).withColumn(
        "membership_status", canonical_status(F.col("membership_status"), MEMBER_STATUSES)
    )
    latest = good.groupBy("member_id").agg(F.max_by(F.struct(*UPDATE_COLUMNS), F.col("seq")).alias("__new"))
    columns = [f.name for f in SCHEMAS["members"].fields]
    new_members = members.join(latest, "member_id", "left").select(
        *[
            F.when(F.col("__new").isNotNull(), F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c)
            if c in UPDATE_COLUMNS
            else F.col(c)
            for c in columns
        ]
    )
    new_audit = audit_member_status(members, good.select("seq", "op", "member_id", "membership_status", "changed_at"), audit)
    rejected = judged.where(~F.col("accepted")).select(F.lit("member_updates").alias("table_name"), "seq", "reasons")
    return UpdateResult(answers, new_members, new_audit, rejected)
