"""Change feed ingestion: parse and validate each change, then store or quarantine it."""

from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from duebook.functions.dates import parse_date
from duebook.functions.money import parse_amount
from duebook.operators.changes import DELETED, get_latest_per_key
from duebook.operators.integrity import flag_orphans, parent_keys
from duebook.operators.joins import any_of, skew_join, stack
from duebook.session import fits_one_task, run_concurrently
from duebook.sources import schemas
from duebook.sources.books import Books, Source, open_books
from duebook.sources.schemas import (
    DELETE,
    DOCUMENT_AMOUNTS,
    DOCUMENT_DATES,
    DOCUMENTS,
    CHANGE_FEED,
    INSERT,
    TEXT,
    UPDATE,
    Table,
)
from duebook.sources.stored import StoredTable
from duebook.sources.workspace import materialize, make_unique_path

ACCEPTED = "ok"

ACCEPTED_CHANGES = Table(
    "accepted_changes", {**CHANGE_FEED.columns, **DOCUMENTS.columns}, CHANGE_FEED.key
)
REJECTED_CHANGES = Table(
    "rejected_changes", {**CHANGE_FEED.columns, "verdict": TEXT}, CHANGE_FEED.key
)

# Rejection reason for each foreign key violation, in evaluation order.
ORPHAN_VERDICTS = {
    schemas.KNOWN_ACCOUNT: "unknown_account",
    schemas.KNOWN_HEADER: "unknown_header",
    schemas.SOURCE_FK: "unknown_code",
    schemas.DEBIT_REASON_FK: "unknown_code",
}


def _typed(column: str) -> Column:
    return (parse_date if column in DOCUMENT_DATES else parse_amount)(col(column))


def _any_malformed(columns: tuple[str, ...]) -> Column:
    return any_of(
        col(column).isNotNull() & _typed(column).isNull() for column in columns
    )


def validate_changes(changes: DataFrame, books: Books) -> DataFrame:
    """Add a ``verdict`` column with each change's first failed check, or ``ok``.

    Deletes require only an ID. Null fields pass validation, as they would in the database.
    """
    change_type = col("change_type")
    has_id = col("transaction_id").isNotNull()
    is_well_formed = when(has_id, change_type.isin(UPDATE, DELETE)).otherwise(
        change_type == INSERT
    )
    too_long = any_of(
        length(name) > limit for name, limit in DOCUMENTS.text_limits.items()
    )
    verdict = (
        when(change_type.isNull() | ~is_well_formed, "bad_change")
        .when(change_type == DELETE, ACCEPTED)
        .when(_any_malformed(DOCUMENT_DATES), "bad_date")
        .when(_any_malformed(DOCUMENT_AMOUNTS), "bad_amount")
        .when(too_long, "too_long")
    )
    parents = {}
    for foreign_key, orphan_verdict in ORPHAN_VERDICTS.items():
        flag = f"unknown_{foreign_key.columns[-1]}"
        parents[flag] = parent_keys(books, foreign_key)
        verdict = verdict.when(col(flag), orphan_verdict)
    flagged = flag_orphans(changes, parents, CHANGE_FEED.key)
    return flagged.select(
        *changes.columns, verdict.otherwise(ACCEPTED).alias("verdict")
    )


class FeedIntake:
    """Store ingested changes in ``folder``, with accepted rows parsed and rejected rows raw."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.accepted = StoredTable(spark, folder, ACCEPTED_CHANGES)
        self.rejected = StoredTable(spark, folder, REJECTED_CHANGES)

    def take(self, books: Books) -> None:
        """Validate and store the changes in ``books.feed`` that have not been ingested yet."""
        seen = stack(
            *(
                table.read().select("change_id")
                for table in (self.accepted, self.rejected)
            )
        )
        new_changes = books.feed.distinct().join(seen, "change_id", "left_anti")
        new_changes = (
            new_changes if fits_one_task(new_changes) else materialize(new_changes)
        )
        validated = materialize(validate_changes(new_changes, books))
        has_values = col("change_type") != DELETE
        parsed_columns = {
            name: when(has_values, _typed(name))
            for name in DOCUMENT_DATES + DOCUMENT_AMOUNTS
        }
        is_accepted = col("verdict") == ACCEPTED

        def write_accepted() -> None:
            if not validated.filter(is_accepted).isEmpty():
                tag = f"delivery{len(self.accepted.tags()) + 1}"
                self.accepted.append(
                    validated.filter(is_accepted).withColumns(parsed_columns), tag
                )

        run_concurrently(
            self._spark,
            write_accepted,
            lambda: self.rejected.append(validated.filter(~is_accepted)),
        )

    def progress(self) -> str:
        """Return a checkpoint tag covering all accepted changes. It advances with each batch."""
        return f"delivery{len(self.accepted.tags())}"

    def news_for(self, table: StoredTable) -> DataFrame | None:
        """Return changes accepted since the table's last ``progress`` tag, or None without one."""
        applied = set(table.tags())
        tags = self.accepted.tags()
        if applied.isdisjoint(tags):
            return None
        return self.accepted.written(
            *takewhile(lambda tag: tag not in applied, reversed(tags))
        )

    def history(self, documents: DataFrame | None = None) -> DataFrame:
        """Return accepted updates and deletes, optionally limited to the IDs in ``documents``."""
        changes = self.accepted.read().filter(col("change_type") != INSERT)
        if documents is None:
            return changes
        ids = documents.select(*DOCUMENTS.key).distinct()
        return skew_join(changes, ids, DOCUMENTS.key, "left_semi")

    def corrections(self, new_changes: DataFrame | None = None) -> DataFrame:
        """Return a change set with the latest accepted update or delete for each document.

        If ``new_changes`` is given, only those changes are included. Late-arriving changes that
        have already been superseded are skipped.
        """
        latest = get_latest_per_key(
            self.history(new_changes), DOCUMENTS.key, "change_id"
        )
        if new_changes is not None:
            latest = latest.join(new_changes, "change_id", "left_semi")
        return latest.select(
            *DOCUMENTS.columns, (col("change_type") == DELETE).alias(DELETED)
        )


def load_transaction_feed(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Validate each change against the document table's types, length limits and foreign keys.

    Returns every change's verdict, with parsed dates and amounts for the accepted changes.
    """
    intake = FeedIntake(spark, target or make_unique_path(spark, "feed"))
    intake.take(open_books(spark, source))
    id_columns = ("change_id", "change_type", "transaction_id")
    accepted = intake.accepted.read().select(
        *id_columns, lit(ACCEPTED).alias("verdict"), *DOCUMENT_DATES, *DOCUMENT_AMOUNTS
    )
    return stack(accepted, intake.rejected.read().select(*id_columns, "verdict"))
