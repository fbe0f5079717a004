"""Request-stream monitor: traffic rollup, late audit, error alerts and scaling.

One ``foreachBatch`` job over the request stream. For each micro-batch it

1. computes the watermark of every upload batch it holds and drops late and
   untimed rows (:mod:`logpulse.streaming.watermark`);
2. adds the counts of the kept rows to the open site minutes, which it carries
   from one micro-batch to the next;
3. writes one audit row per upload batch (rows, untimed, late, watermark);
4. closes the minutes the watermark has passed: their counts are final, so
   they are stored for good, error alerts are raised for them and the scaling
   policy advances over them with its per-site state (last 59 counts, last
   minute, last scale-out).

All outputs are epoch tables (:mod:`logpulse.streaming.epochs`) below
``out_dir``; with the query's checkpoint this makes every micro-batch
exactly-once across stops and restarts. :meth:`RequestMonitor.flush` closes
the remaining open minutes once the stream is drained. The rows that came too
late are made up for by :meth:`RequestMonitor.restate`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from logpulse import config as C
from logpulse.functions import status as S
from logpulse.functions import timecols as T
from logpulse.operators import forecast as FC
from logpulse.operators import scaling as pol
from logpulse.session import small_side, spread_by
from logpulse.streaming.epochs import EpochTables
from logpulse.streaming.watermark import LATEST, Latest, advance, batch_maxima, flag_late

MINUTES = StructType(
    [
        StructField("site_id", StringType()),
        StructField("minute", TimestampType()),
        StructField("requests", LongType()),
        StructField("bytes", LongType()),
        StructField("client_4xx", LongType()),
        StructField("server_5xx", LongType()),
    ]
)
AUDIT = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("rows", LongType()),
        StructField("untimed", LongType()),
        StructField("late", LongType()),
        StructField("watermark", TimestampType()),
        StructField("max_lateness_s", LongType()),
    ]
)
COUNTS = ("requests", "bytes", "client_4xx", "server_5xx")
STATE = StructType([*LATEST.fields, StructField("closed_us", LongType()), StructField("policy_epoch", LongType())])
RESTATED = StructType([*MINUTES.fields, *(StructField(f"live_{name}", LongType()) for name in COUNTS)])
ALERTS = StructType(
    [
        StructField("site_id", StringType()),
        StructField("minute", TimestampType()),
        StructField("requests", LongType()),
        StructField("errors", LongType()),
        StructField("error_pct", DoubleType()),
    ]
)
RECS = StructType(
    [
        StructField("site_id", StringType()),
        StructField("minute", TimestampType()),
        StructField("request_count", LongType()),
        StructField("action", StringType()),
        StructField("reason", StringType()),
        StructField("suggested_instances", LongType()),
        StructField("predicted_load_avg", DoubleType()),
        StructField("is_anomaly", BooleanType()),
        StructField("estimated_hourly_cost", DoubleType()),
    ]
)
POLICY = StructType(
    [
        StructField("site_id", StringType()),
        StructField("last_minute", TimestampType()),
        StructField("history", ArrayType(LongType())),
        StructField("last_scale", TimestampType()),
    ]
)
FLUSH_EPOCH = 1 << 62


def site_minutes(requests: DataFrame) -> DataFrame:
    """Requests, bytes, 4xx and 5xx per site and UTC minute."""
    return requests.groupBy("site_id", T.minute_of("ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        F.count_if(S.is_client_error("status")).alias("client_4xx"),
        F.count_if(S.is_server_error("status")).alias("server_5xx"),
    )


def _added_up(minutes: DataFrame) -> DataFrame:
    return minutes.groupBy("site_id", "minute").agg(*[F.sum(c).alias(c) for c in COUNTS])


class RequestMonitor:
    """``foreachBatch`` handler of the request stream; see the module docstring."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        *,
        sites: DataFrame | None = None,
        alerts: bool = True,
        scaling: bool = False,
        delay_s: int = C.WATERMARK_DELAY_S,
        alert_pct: float = C.ERROR_ALERT_PCT,
    ):
        self.spark = spark
        self.tables = EpochTables(spark, out_dir)
        self.sites = sites
        self.alerts_on = alerts
        self.scaling_on = scaling
        self.delay_s = delay_s
        self.alert_pct = alert_pct
        if scaling and sites is None:
            raise ValueError("scaling needs the sites table for the last known scale-outs")
        if scaling:
            self._seed = sites.select("site_id", F.col("last_scale_at").alias("seed_scale"))

    # ------------------------------------------------------------------ batch
    def process(self, batch: DataFrame, epoch: int) -> None:
        df = batch.persist()
        try:
            before = self._state(epoch - 1)
            marks, latest = advance(Latest(*before[:3]), batch_maxima(df), self.delay_s)
            flagged = flag_late(df, marks)
            self.tables.write(self._audit(flagged), "audit", epoch)
            kept = flagged.where(~F.col("untimed") & ~F.col("late"))
            counts = _added_up(self.tables.read_epoch("open", MINUTES, epoch - 1).unionByName(site_minutes(kept))).persist()
            try:
                closed_us = None if latest.overall_us is None else (latest.overall_us - self.delay_s * 1_000_000) // 60_000_000 * 60_000_000
                is_closed = F.coalesce(F.unix_micros("minute") < F.lit(closed_us).cast("long"), F.lit(False))
                self.tables.write(counts.where(is_closed), "minutes", epoch)
                self.tables.write(counts.where(~is_closed), "open", epoch)
                judged = closed_us != before.closed_us and self._judge(counts.where(is_closed), before.policy_epoch, epoch)
            finally:
                counts.unpersist()
            state = (*latest, closed_us, epoch if judged else before.policy_epoch)
            self.tables.write(self.spark.createDataFrame([state], STATE), "state", epoch)
        finally:
            df.unpersist()

    def _state(self, epoch: int | None) -> Row:
        return self.tables.read_epoch("state", STATE, epoch).first() or Row(*STATE.fieldNames())(*[None] * len(STATE))

    def _last_epoch(self) -> int | None:
        return self.tables.read("state", STATE).agg(F.max("epoch")).first()[0]

    def _audit(self, flagged: DataFrame) -> DataFrame:
        behind = (F.unix_micros("watermark") - F.unix_micros("ts")) / 1_000_000
        return flagged.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("untimed").alias("untimed"),
            F.count_if("late").alias("late"),
            F.first("watermark").alias("watermark"),
            F.max(F.when(F.col("late"), F.floor(behind))).cast("long").alias("max_lateness_s"),
        )

    def _judge(self, counts: DataFrame, policy_epoch: int | None, epoch: int) -> bool:
        """Alerts and recommendations for minutes that are complete; whether there were any to recommend for."""
        if self.alerts_on:
            errors = F.col("client_4xx") + F.col("server_5xx")
            pct = 100.0 * errors / F.col("requests")
            alerts = counts.select("site_id", "minute", "requests", errors.alias("errors"), pct.alias("error_pct"))
            self.tables.write(alerts.where(F.col("error_pct") > self.alert_pct), "alerts", epoch)
        if self.scaling_on and not counts.isEmpty():
            self._advance_scaling(counts, policy_epoch, epoch)
            return True
        return False

    # ------------------------------------------------------------------ scaling
    def _advance_scaling(self, counts: DataFrame, policy_epoch: int | None, epoch: int) -> None:
        """Recommend every newly closed minute per site and carry the policy state forward.

        A site's rows are its newly closed occupied minutes plus its state (the
        last minute already recommended, its last 59 counts and its last
        scale-out, or the catalogue's last known scale-out for a new site). The
        per-site step fills the idle minutes since the last recommended one,
        fits the trailing windows and folds the cooldown; idle minutes after the
        last occupied closed minute wait for the next close.
        """
        prev = self.tables.read_epoch("policy", POLICY, policy_epoch)
        state = small_side(self._seed.join(prev, "site_id", "full"))
        rows = counts.select("site_id", T.epoch_s("minute").alias("_t"), F.col("requests").alias("request_count")).join(
            state, "site_id", "left"
        )
        out_schema = StructType(
            list(RECS.fields)
            + [
                StructField("history", ArrayType(LongType())),
                StructField("last_scale", TimestampType()),
                StructField("is_state", BooleanType()),
            ]
        )
        length = C.HISTORY_LENGTH

        def advance(pdf: pd.DataFrame) -> pd.DataFrame:
            site = pdf["site_id"].iloc[0]
            occupied = dict(zip(pdf["_t"].astype("int64"), pdf["request_count"].astype("int64")))
            hist = pdf["history"].iloc[0]
            hist = [] if hist is None or (not isinstance(hist, (list, np.ndarray))) else list(hist)
            last_minute = pdf["last_minute"].iloc[0]
            lo = int(FC._epoch_seconds(pd.Series([last_minute]))[0]) + 60 if not pd.isna(last_minute) else min(occupied)
            hi = max(occupied)
            minutes = np.arange(lo, hi + 60, 60, dtype=np.int64)
            counts_new = np.array([occupied.get(int(m), 0) for m in minutes], dtype=np.int64)
            y = np.concatenate([np.asarray(hist, dtype=np.float64), counts_new.astype(np.float64)])
            start = len(hist)
            n, z, loads, inst = FC.trailing_fit(y, start, length)
            ls, seed_ts = pdf["last_scale"].iloc[0], pdf["seed_scale"].iloc[0]
            carried = ls if not pd.isna(ls) else seed_ts
            init = None if pd.isna(carried) else FC._epoch_seconds(pd.Series([carried]))[0]
            acts, why, _, last = pol.fold_policy(minutes.astype(np.float64), z, loads, inst, init)
            recs = pd.DataFrame(
                {
                    "site_id": site,
                    "minute": pd.to_datetime(minutes, unit="s"),
                    "request_count": counts_new,
                    "action": acts,
                    "reason": why,
                    "suggested_instances": np.asarray(inst, dtype="int64"),
                    "predicted_load_avg": np.asarray(loads, dtype="float64"),
                    "is_anomaly": [pol.is_spike(None if np.isnan(v) else v) for v in z],
                    "estimated_hourly_cost": [pol.hourly_cost(int(i)) for i in inst],
                    "history": None,
                    "last_scale": pd.NaT,
                    "is_state": False,
                }
            )
            st = pd.DataFrame(
                {
                    "site_id": [site],
                    "minute": [pd.Timestamp(int(minutes[-1]), unit="s")],
                    "history": [[int(v) for v in y[-(length - 1):]]],
                    "last_scale": [pd.Timestamp(last, unit="s") if last is not None else pd.NaT],
                    "is_state": [True],
                }
            )
            return pd.concat([recs, st], ignore_index=True)

        res = spread_by(rows, ["site_id"]).groupBy("site_id").applyInPandas(advance, out_schema).persist()
        try:
            self.tables.write(res.where(~F.col("is_state")).select(*RECS.fieldNames()), "recommendations", epoch)
            upd = res.where(F.col("is_state")).select("site_id", F.col("minute").alias("last_minute"), "history", "last_scale")
            kept = prev.join(upd.select("site_id"), "site_id", "left_anti")
            self.tables.write(kept.unionByName(upd), "policy", epoch)
        finally:
            res.unpersist()

    # ------------------------------------------------------------------ control
    def start(self, stream: DataFrame, checkpoint: str, *, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "30 seconds")
        return w.start()

    def flush(self) -> None:
        """Judge every minute still open (the stream is drained); replaces any earlier flush."""
        last = self._last_epoch()
        if last is not None:
            self._judge(self.tables.read_epoch("open", MINUTES, last), self._state(last).policy_epoch, FLUSH_EPOCH)

    def restate(self, complete: DataFrame, *, drained: bool = False) -> DataFrame:
        """Correct the stored counts of the minutes that late rows belong to.

        ``complete`` is the full request table, late rows included. Minutes that
        are still open are left to the stream, unless it is ``drained``. Returns
        the corrected minutes with the counts they had (``live_...``). What is
        stored is the difference, so a correction is never made twice.
        """
        done = self.tables.read("restated", RESTATED).agg(F.max("epoch")).first()[0]
        live = self.traffic().select("site_id", "minute", *[F.col(c).alias(f"live_{c}") for c in COUNTS])
        full = site_minutes(complete.where("ts is not null")).join(live, ["site_id", "minute"], "left")
        full = full.select("site_id", "minute", *COUNTS, *[F.coalesce(f"live_{c}", F.lit(0)).alias(f"live_{c}") for c in COUNTS])
        short = full.where("requests > live_requests")
        if not drained:
            closed_us = self._state(self._last_epoch()).closed_us
            short = short.where(F.unix_micros("minute") < F.lit(closed_us).cast("long"))
        number = 0 if done is None else done + 1
        self.tables.write(short, "restated", number)
        return self.tables.read_epoch("restated", RESTATED, number)

    # ------------------------------------------------------------------ results
    def _with_flush(self, name: str, schema: StructType) -> DataFrame:
        """Regular output plus the rows of the last flush that no regular epoch emitted."""
        df = self.tables.read(name, schema)
        regular = df.where(F.col("epoch") < FLUSH_EPOCH).drop("epoch")
        flushed = df.where(F.col("epoch") == FLUSH_EPOCH).drop("epoch")
        return regular.unionByName(flushed.join(regular.select("site_id", "minute"), ["site_id", "minute"], "left_anti"))

    def traffic(self) -> DataFrame:
        """Per site and minute: requests, bytes, 4xx and 5xx of the kept rows, open minutes and corrections included."""
        stored = self.tables.read("minutes", MINUTES).drop("epoch")
        still_open = self.tables.read_epoch("open", MINUTES, self._last_epoch())
        missed = [(F.col(c) - F.col(f"live_{c}")).alias(c) for c in COUNTS]
        restated = self.tables.read("restated", RESTATED).select("site_id", "minute", *missed)
        return _added_up(stored.unionByName(still_open).unionByName(restated))

    def audit(self) -> DataFrame:
        """Per upload batch: rows, untimed and late ones, the watermark and the greatest lateness."""
        parts = self.tables.read("audit", AUDIT).groupBy("batch_id")  # a trigger may end within an upload batch
        return parts.agg(*[F.sum(c).alias(c) for c in ("rows", "untimed", "late")], F.max("watermark").alias("watermark"), F.max("max_lateness_s").alias("max_lateness_s"))

    def alerts(self) -> DataFrame:
        return self._with_flush("alerts", ALERTS)

    def recommendations(self) -> DataFrame:
        return self._with_flush("recommendations", RECS)
