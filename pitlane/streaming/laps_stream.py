"""Structured Streaming jobs over arriving laps and scores.

Laps arrive as files. Each job keeps its progress in a checkpoint folder, so
a restart resumes where it stopped and the sink neither loses nor repeats
rows. State is kept per vehicle: micro-batch rows
of one vehicle are sorted by lap, and a lap at or below the last lap already
processed for its vehicle is dropped and counted (a rerun in batch corrects
for late data).
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pitlane.functions.columns import nan_to_null
from pitlane.operators import scores
from pitlane.operators.wear import component_stress_columns
from pitlane.session import is_local_fs, local_path, ship_library
from pitlane.sources import snapshot
from pitlane.specs import WearSettings, scoring_features

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SCORE_OUTPUT = ("kind string, vehicle_id string, lap int, component string, instant_score double, "
                "wear_score double, dropped long")


def stream_files(spark: SparkSession, path: str, schema, *, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet files: a folder, or one file of a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = local_path(path) if is_local_fs(path) else None
    if local is not None and os.path.isfile(local):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def run_to_end(query, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query, however long its input takes; fail on error or after a given limit."""
    if timeout_s is None:
        query.awaitTermination()
        return
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def _is_missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _score_rows(pdfs, order_cols: Sequence[str]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame(columns=["lap", *order_cols])
    rows = pd.concat(frames, ignore_index=True)
    return rows.sort_values(["lap", *order_cols], kind="mergesort", na_position="first").reset_index(drop=True)


class WearScores(StatefulProcessor):
    """Wear of each arriving lap of a vehicle. The state is its first lap, last lap and four wear scores."""

    def __init__(self, settings: WearSettings):
        self.settings = settings

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getValueState("current", starting_schema(self.settings))

    def handleInitialState(self, key, initialState, timerValues) -> None:
        first_lap, last_lap, *ks = initialState.drop(columns="vehicle_id").iloc[0]
        self.current.update((int(first_lap), int(last_lap), *map(float, ks)))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        names, s = list(self.settings.components), float(self.settings.smoothing)
        first_lap, last_lap, *ks = self.current.get() if self.current.exists() else (None, None, *[None] * len(names))
        out, dropped = [], 0
        for row in _score_rows(rows, [f"x_{n}" for n in names]).itertuples(index=False):
            lap = int(row.lap)
            if last_lap is not None and lap <= last_lap:
                dropped += 1
                continue
            first_lap, last_lap = lap if first_lap is None else first_lap, lap
            for i, n in enumerate(names):
                x = float(getattr(row, f"x_{n}"))
                w = min(0.5, self.settings.wear_rate * (lap - first_lap + 1)) * (1.0 + x * 0.5)
                ks[i] = min(1.0, s * (x if ks[i] is None else ks[i]) + (1.0 - s) * x + w)
                out.append(("score", key[0], lap, n, x, ks[i], None))
        if dropped:
            out.append(("dropped", key[0], None, None, None, None, dropped))
        if last_lap is not None:
            self.current.update((first_lap, last_lap, *ks))
        if out:
            yield pd.DataFrame(out, columns=["kind", "vehicle_id", "lap", "component", "instant_score", "wear_score", "dropped"])

    def close(self) -> None:
        pass


def starting_schema(settings: WearSettings) -> str:
    return ", ".join(["first_lap int", "last_lap int", *[f"k_{n} double" for n in settings.components]])


def starting_state(scored: DataFrame, settings: WearSettings = WearSettings()) -> DataFrame:
    """Where the stored wear scores of each vehicle stand: first lap, last lap and the last score of each component.

    ``scored`` has one row for each vehicle, lap and component.
    """
    last = [F.max_by("wear_score", F.when(F.col("component") == n, F.col("lap"))).alias(f"k_{n}") for n in settings.components]
    return scored.groupBy("vehicle_id").agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), *last)


def wear_score_stream(laps: DataFrame, bounds: dict[str, tuple[float, float]],
                      settings: WearSettings = WearSettings(), scored: DataFrame | None = None) -> DataFrame:
    """Scores of arriving laps with frozen bounds, one row per (lap, component),
    plus a ``dropped`` row per vehicle and batch that skipped late laps.

    With ``scored``, wear scores that a batch job stored with the same bounds,
    a new stream goes on after them and needs only the laps since then."""
    stress = component_stress_columns(settings.components,
                                      lambda f: (F.lit(float(bounds[f][0])), F.lit(float(bounds[f][1]))))
    x = laps.where(F.col("lap").isNotNull()).select(
        "vehicle_id", F.col("lap").cast("int").alias("lap"), *[c.alias(f"x_{n}") for n, c in stress])
    start = None if scored is None else starting_state(scored, settings).groupBy("vehicle_id")
    return _stateful(x, WearScores(settings), start)


def _stateful(rows: DataFrame, processor: StatefulProcessor, start=None) -> DataFrame:
    """Run a processor for each vehicle."""
    ship_library(rows.sparkSession)
    # The processors' state needs this store; streams that began with another keep the one their checkpoint names.
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return rows.groupBy("vehicle_id").transformWithStateInPandas(processor, SCORE_OUTPUT, "append", "none", start)


class WearReplay(StatefulProcessor):
    """Live-viewer scores of each arriving lap of a vehicle.

    A vehicle's laps with their seven scoring features are a list in the state store, and a batch appends its new
    laps to it. A lap inside the bounds so far takes one step from the last scores; only one that moves a bound
    reads the list and scores the earlier laps again.
    """

    def __init__(self, settings: WearSettings):
        self.settings = settings
        self.features = list(scoring_features(settings.components))

    def init(self, handle: StatefulProcessorHandle) -> None:
        values = ", ".join(f"{f} double" for f in self.features)
        self.stored = handle.getListState("laps", f"lap int, {values}")
        numbers = [f"{kind}_{f} double" for kind in ("lo", "hi") for f in self.features] + [
            f"k_{name} double" for name in self.settings.components]
        self.current = handle.getValueState("current", ", ".join(["first_lap int", "last_lap int", *numbers]))

    def instant(self, values: dict, lo: dict, hi: dict, weights) -> float:
        total = 0.0
        for f, w in weights.items():
            v = values[f]
            if v is not None and hi[f] > lo[f]:
                total += w * max(0.0, min(1.0, (v - lo[f]) / (hi[f] - lo[f])))
        return total / sum(weights.values())

    def step(self, k: float | None, x: float, rel_lap: int) -> float:
        s = self.settings.smoothing
        w = min(0.5, self.settings.wear_rate * rel_lap) * (1.0 + x * 0.5)
        return min(1.0, s * (x if k is None else k) + (1.0 - s) * x + w)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        n, components = len(self.features), self.settings.components
        first_lap, last_lap, lo, hi, ks = None, None, {}, {}, {}
        if self.current.exists():
            first_lap, last_lap, *numbers = self.current.get()
            # A feature that had no value yet has no bounds.
            lo, hi = ({f: v for f, v in zip(self.features, part) if v is not None} for part in (numbers[:n], numbers[n:2 * n]))
            ks = dict(zip(components, numbers[2 * n:]))
        earlier, new, out, dropped = None, [], [], 0
        for row in _score_rows(rows, self.features).itertuples(index=False):
            lap = int(row.lap)
            if last_lap is not None and lap <= last_lap:
                dropped += 1
                continue
            first_lap, last_lap = lap if first_lap is None else first_lap, lap
            values = {f: None if _is_missing(v := getattr(row, f)) else float(v) for f in self.features}
            moved = {f: v for f, v in values.items() if v is not None and not (f in lo and lo[f] <= v <= hi[f])}
            for f, v in moved.items():
                lo[f], hi[f] = min(lo.get(f, v), v), max(hi.get(f, v), v)
            if moved:
                if earlier is None:
                    earlier = [(r[0], dict(zip(self.features, r[1:]))) for r in self.stored.get()] if self.stored.exists() else []
                ks = dict.fromkeys(components)
                for lap_then, then in [*earlier, *new]:
                    ks = self.scores(ks, then, lo, hi, lap_then - first_lap + 1)[1]
            new.append((lap, values))
            xs, ks = self.scores(ks, values, lo, hi, lap - first_lap + 1)
            out += [("score", key[0], lap, name, xs[name], ks[name], None) for name in components]
        if new:
            self.stored.appendList([(lap, *[values[f] for f in self.features]) for lap, values in new])
            self.current.update((first_lap, last_lap, *[b.get(f) for b in (lo, hi) for f in self.features], *ks.values()))
        if dropped:
            out.append(("dropped", key[0], None, None, None, None, dropped))
        if out:
            yield pd.DataFrame(out, columns=["kind", "vehicle_id", "lap", "component", "instant_score", "wear_score", "dropped"])

    def scores(self, ks: dict, values: dict, lo: dict, hi: dict, rel_lap: int) -> tuple[dict, dict]:
        """Stress and wear of each component after one more lap."""
        lo, hi = ({f: b.get(f, 0.0) for f in self.features} for b in (lo, hi))
        xs = {name: self.instant(values, lo, hi, weights) for name, weights in self.settings.components.items()}
        return xs, {name: self.step(ks.get(name), x, rel_lap) for name, x in xs.items()}

    def close(self) -> None:
        pass


def wear_replay_stream(laps: DataFrame, settings: WearSettings = WearSettings()) -> DataFrame:
    """Live-viewer scores of each arriving lap: bounds over the vehicle's laps so far."""
    features = list(scoring_features(settings.components))
    x = laps.where(F.col("lap").isNotNull()).select(
        "vehicle_id", F.col("lap").cast("int").alias("lap"), *[nan_to_null(f).cast("double").alias(f) for f in features])
    return _stateful(x, WearReplay(settings))


def write_stream(df: DataFrame, sink: str, checkpoint: str, *, name: str | None = None):
    """Append a stream to a Parquet table; the checkpoint makes the sink exactly-once."""
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.outputMode("append").trigger(availableNow=True).start()


def snapshot_merger(spark: SparkSession, root: str, initial: Callable[[], DataFrame]):
    """A ``foreachBatch`` function that merges a batch of scored laps into the
    versioned snapshot. Version ``batch_id + 1`` is the table after that
    batch, so replaying a batch after a failure finds it and does nothing; a
    write that broke off is done again."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in snapshot.versions(spark, root):
            return
        current = snapshot.read_latest(spark, root, initial=None)
        if current is None:
            current = initial()
        candidates = scores.snapshot_rows(scores.latest_scores(batch))
        merged = snapshot.newer_wins(current, candidates)
        snapshot.publish(spark, merged, root, version=version)

    return merge


def run_snapshot_stream(spark: SparkSession, scored: DataFrame, root: str, checkpoint: str,
                        initial: Callable[[], DataFrame]):
    return (scored.writeStream.foreachBatch(snapshot_merger(spark, root, initial))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
