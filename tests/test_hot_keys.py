"""Test that shuffle reads stay balanced across tasks when a third of all documents are identical."""

import json
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

from tests.builders import account, document

DOCUMENTS = 9_000

# Use a separate Spark session, since per-task read metrics are only available in the event log.
# Automatic broadcast joins and AQE are disabled, so the jobs must handle skew themselves.
JOBS_SCRIPT = """
import sys
from duebook import Books, build_session, jobs
from duebook.operators.integrity import flag_orphans, parent_keys
from duebook.plans import audit
from duebook.plans.models import anomalies
from duebook.sources.schemas import DOCUMENTS, KNOWN_ACCOUNT, KNOWN_HEADER

source, folder = sys.argv[1:]
spark = build_session(settings={
    "spark.master": "local[4]",
    "spark.checkpoint.dir": f"{folder}/shared",
    "spark.duebook.maxRowsPerTask": "500",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.dir": folder,
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "20",
})
books = Books.from_folder(spark, source)
parents = {"a": parent_keys(books, KNOWN_ACCOUNT), "b": parent_keys(books, KNOWN_HEADER)}
anomalies.MAX_BROADCAST_CASES = 0
for result in (
    flag_orphans(books.documents, parents, DOCUMENTS.key),
    audit.double_posted_documents(spark, books),
    anomalies.posting_anomaly_scores(spark, books),
    jobs.load_receivables_database(spark, books),
):
    result.write.format("noop").mode("overwrite").save()
spark.stop()
"""


def test_no_task_reads_over_15_percent_of_shuffle_records(make_books, tmp_path):
    hot_key_rows = [document("hot", 1) for _ in range(DOCUMENTS // 3)]
    other_rows = [
        document(str(n % 500), n, application_id=n)
        for n in range(DOCUMENTS - len(hot_key_rows))
    ]
    books = make_books(
        account_master=[account("hot")], account_transactions=hot_key_rows + other_rows
    )
    command = [sys.executable, "-c", JOBS_SCRIPT, books, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=900)

    reads_by_stage = defaultdict(list)
    for event in map(
        json.loads, next(tmp_path.glob("local-*")).read_text().splitlines()
    ):
        if event["Event"] == "SparkListenerTaskEnd":
            shuffle_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
            reads_by_stage[event["Stage ID"]].append(
                shuffle_metrics["Total Records Read"]
            )
    max_task_shares = [
        max(counts) / sum(counts)
        for counts in reads_by_stage.values()
        if sum(counts) >= len(hot_key_rows)
    ]
    assert len(max_task_shares) > 15 and max(max_task_shares) <= 0.15
