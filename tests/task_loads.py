"""Run jobs and print, as JSON, each run's total rows shuffled or written and its largest per-task shuffle read.

Usage: ``python -m tests.task_loads LOG_DIR RUNS``, where ``RUNS`` is a JSON object that maps a label to a job's name,
its arguments, session settings, and any rows to append to its tables first.
Metrics come from Spark's event log, which can only be enabled for a new session, so this runs in a separate process.
"""

import json
import sys
from pathlib import Path

from tests.support import add_rows
from tollbook.catalog import jobs
from tollbook.session import get_session


def collect_task_metrics(
    log_dir: str, runs: dict[str, tuple[str, list, dict, dict]]
) -> dict[str, dict[str, int]]:
    spark = get_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": log_dir,
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }
    )
    for label, (job_name, job_args, settings, new_rows) in runs.items():
        spark.sparkContext.setLocalProperty("measured_run", label)
        add_rows(job_args[0], **new_rows)
        for setting in settings.items():
            spark.conf.set(*setting)
        result_df = jobs()[job_name](spark, *job_args)
        # Jobs with a state directory run eagerly; evaluating their result would only read the stored history.
        if len(job_args) == 1:
            result_df.write.format("noop").mode("append").save()
        for setting in settings:
            spark.conf.unset(setting)
    event_log = Path(log_dir, spark.sparkContext.applicationId)
    spark.stop()

    metrics = {label: {"largest_task": 0, "moved": 0} for label in runs}
    run_metrics_by_stage = {}
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            run_metrics_by_stage[event["Stage Info"]["Stage ID"]] = metrics[
                event["Properties"]["measured_run"]
            ]
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            run_metrics = run_metrics_by_stage[event["Stage ID"]]
            task_metrics = event["Task Metrics"]
            shuffle_records = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            run_metrics["largest_task"] = max(
                run_metrics["largest_task"], shuffle_records
            )
            run_metrics["moved"] += (
                shuffle_records + task_metrics["Output Metrics"]["Records Written"]
            )
    return metrics


if __name__ == "__main__":
    print(json.dumps(collect_task_metrics(sys.argv[1], json.loads(sys.argv[2]))))
