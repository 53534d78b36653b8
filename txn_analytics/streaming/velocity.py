"""Live alerts for users who pay more often within an hour than a limit allows.

A row at time *t* breaches the limit when more than ``limit`` of its user's accepted rows lie
after *t* minus an hour and up to *t*, by record time. Each user and UTC day of a breach gives
one alert, in the micro-batch that completes the breach, whatever order records arrive in.

State is kept in the query's checkpoint, so counts survive a restart. It is small: a user's day
without a breach has at most ``limit`` rows in any hour; a day with one only needs to know that; and
of the day before, the last ``limit`` rows of its last hour decide all that any number of them could.
The same holds for part of a day's rows, so each task first reduces what it read, and a user with a
large share of all records sends few rows to the task of their state.

Most users pay only a few times a day. A state of their own would cost each of them far more time and
memory than their rows do, so the users of a day share ``SLOTS`` states, each a compressed table.
"""

from __future__ import annotations

import datetime as dt
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txn_analytics.functions.records import typed_rows
from txn_analytics.functions.timefmt import MICROS_PER_HOUR
from txn_analytics.functions.validation import filter_accepted
from txn_analytics.sinks.files import read_stored
from txn_analytics.sources.topic import TopicSource, stream_topic

MICROS_PER_DAY = 24 * MICROS_PER_HOUR
ALERTS_SCHEMA = "user string, day date, raised_at timestamp"
SLOTS = 256  # states per day


def deciding_rows(rows: pd.DataFrame, limit: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Of rows (``user, day, at`` in microseconds) on a user's day and in the hour before it, those that
    later rows may need; and each ``user, day`` that breaches the limit. Of a breach, the rows returned
    are those that prove it."""
    group = (pd.factorize(rows["user"])[0].astype(np.int64) << 32) + rows["day"].to_numpy()
    order = np.lexsort((rows["at"].to_numpy(), group))
    rows, group = rows.iloc[order], group[order]
    at = rows["at"].to_numpy()
    on_day = at >= rows["day"].to_numpy() * MICROS_PER_DAY
    # Each row and the one ``limit`` places after it, if both are of the same user and day.
    same = group[limit:] == group[:-limit]
    needed = np.ones(len(rows), bool)
    needed[:-limit] = ~same | on_day[limit:]  # only the last ones of the hour before
    breaches = limit + np.flatnonzero(same & on_day[limit:] & (at[limit:] - at[:-limit] < MICROS_PER_HOUR))
    breached, first = np.unique(group[breaches], return_index=True)
    needed &= ~np.isin(group, breached)
    needed[(breaches[first][:, None] - np.arange(limit + 1)).ravel()] = True
    return rows[needed], rows.iloc[breaches[first]][["user", "day"]]


def _reduced(limit: int):
    """Drops rows that cannot matter to the state, batch by batch."""

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield deciding_rows(rows, limit)[0]

    return fn


def _packed(rows: pd.DataFrame) -> bytes:
    out = io.BytesIO()
    rows.reset_index(drop=True).to_feather(out, compression="zstd")
    return out.getvalue()


def _alerts(limit: int):
    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows[["user", "day", "at"]] for rows in batches)
        raised: list[str] = []
        if state.exists:
            held, raised = state.get
            new = pd.concat([pd.read_feather(io.BytesIO(held)), new[~new["user"].isin(raised)]])
        rows, breaches = deciding_rows(new, limit)
        users = breaches["user"].tolist()
        if users:
            rows = rows[~rows["user"].isin(users)]
        state.update((_packed(rows), [*raised, *users]))
        if users:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=int(key[1]))
            yield pd.DataFrame({"user": users, "day": day, "raised_at": pd.Timestamp.now(tz="UTC")})

    return fn


def velocity_alerts(envelope: DataFrame, limit: int = 5) -> DataFrame:
    """The stream of alerts (``user, day, raised_at``) for a stream of topic records."""
    if limit < 1:
        raise ValueError("the limit is at least one payment")
    typed = typed_rows(envelope.withColumnRenamed("timestamp", "record_time"), keep=("record_time",))
    at = F.unix_micros("record_time")
    # A row counts on its own day and, in the day's last hour, for the start of the next one.
    days = F.array_distinct(F.array(F.floor(at / MICROS_PER_DAY), F.floor((at + MICROS_PER_HOUR) / MICROS_PER_DAY)))
    rows = filter_accepted(typed).where(F.col("user").isNotNull()).select("user", F.explode(days).alias("day"), at.alias("at"))
    return (
        rows.mapInPandas(_reduced(limit), "user string, day long, at long")
        .withColumn("slot", F.pmod(F.xxhash64("user"), F.lit(SLOTS)))
        .groupBy("slot", "day")
        .applyInPandasWithState(
            _alerts(limit), ALERTS_SCHEMA, "held binary, raised array<string>", "append", GroupStateTimeout.NoTimeout
        )
    )


def start_velocity_alerts(
    spark: SparkSession,
    source: TopicSource,
    path: str,
    checkpoint: str,
    limit: int = 5,
    trigger_interval: str = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Write alerts to ``path`` as they arise. The file sink stores each micro-batch once, so a
    batch that is replayed after a failure repeats no alert."""
    writer = (
        velocity_alerts(stream_topic(spark, source), limit)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": trigger_interval}
    return writer.trigger(**trigger).start()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts written so far."""
    return read_stored(spark, path, ALERTS_SCHEMA)
