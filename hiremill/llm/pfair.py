"""Proportionate-fair (Pfair) scheduling of weighted sources (Baruah et al., 1996), computed in parallel.

Block j (zero-based) of a source with weight w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Assigning each slot to the released block with the earliest deadline keeps every source
less than one block from its share of every prefix. With integer weights (quotas), the schedule repeats with a
period equal to their sum. A block's index within its period is called its turn.

A period can be as long as the corpus, so it is split into segments. Scheduling a segment only requires the
blocks pending at its start, at most one per source. The queue length after any slot depends only on the
quotas, and the blocks left pending are always those with the latest deadlines. Each segment is therefore
summarised independently as an outline, and chaining the outlines gives every segment exactly the queue that a
sequential pass over the period would produce.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from hiremill.llm.broadcasts import broadcast
from hiremill.llm.words import sizes_to_offsets
from hiremill.session import rows_per_task, task_count

# Caps sources times segments, and so the data collected and broadcast. Above the cap, segments get longer.
_MAX_CELLS = 1 << 22

# Each task caches the segments it has scheduled, up to this many slots.
_MAX_CACHED_SLOTS = 1 << 24


class PfairScheduler:
    """Earliest-deadline-first scheduler for any range of slots. Ties go to the lower source index."""

    def __init__(self, quotas: Sequence[int]) -> None:
        self.quotas = tuple(quotas)
        self.period = sum(quotas)

    def released_before(self, slot: int) -> list[int]:
        """Return the number of blocks released before `slot`, per source."""
        return [-(-slot * quota // self.period) for quota in self.quotas]

    def fill(self, start: int, end: int, pending: Iterable[int] = ()) -> Iterator[int]:
        """Yield the source of each slot in [start, end), given the sources with a block `pending` at `start`."""
        queue = sorted(self._open_at(start, source) for source in pending)
        for released in self._releases(start, end):
            for entry in released:
                heapq.heappush(queue, entry)
            yield heapq.heappop(queue)[1]

    def outline(self, start: int, end: int) -> tuple[list[int], list[int]]:
        """Return the sources that release a block due after `end`, in order, and the minimum queue length after each.

        The lengths have one extra leading entry, which covers the slots before the first such release.
        """
        queue_length = sum(self.released_before(start)) - start
        sources, min_queue_lengths = [], [queue_length]
        for released in self._releases(start, end):
            queue_length += len(released) - 1
            for deadline, source in released:
                if deadline > end:
                    sources.append(source)
                    min_queue_lengths.append(queue_length)
            min_queue_lengths[-1] = min(min_queue_lengths[-1], queue_length)
        return sources, min_queue_lengths

    def left_waiting(
        self,
        end: int,
        pending: Iterable[int],
        sources: list[int],
        min_queue_lengths: list[int],
    ) -> list[int]:
        """Return the sources still pending at a segment's `end`, given its outline and those `pending` at its start."""
        released_sources = set(sources)
        carried_over = (
            source
            for source in pending
            if source not in released_sources
            and end * self.quotas[source] % self.period
        )
        queue = sorted(
            heapq.nlargest(
                min_queue_lengths[0],
                (self._open_at(end, source) for source in carried_over),
            )
        )
        for source, queue_length in zip(sources, min_queue_lengths[1:], strict=True):
            heapq.heappush(queue, self._open_at(end, source))
            while len(queue) > queue_length:
                heapq.heappop(queue)
        return [source for _, source in queue]

    def _due(self, source: int, block: int) -> tuple[int, int]:
        return -(-(block + 1) * self.period // self.quotas[source]), source

    def _open_at(self, slot: int, source: int) -> tuple[int, int]:
        return self._due(source, slot * self.quotas[source] // self.period)

    def _releases(self, start: int, end: int) -> Iterator[list[tuple[int, int]]]:
        """Yield, for each slot, the (deadline, source) of the blocks released in it."""

        def release_event(source: int, block: int) -> tuple[int, int, int]:
            return block * self.period // self.quotas[source], source, block

        upcoming = sorted(
            release_event(source, block)
            for source, block in enumerate(self.released_before(start))
        )
        for slot in range(start, end):
            released = []
            while upcoming[0][0] == slot:
                _, source, block = upcoming[0]
                heapq.heapreplace(upcoming, release_event(source, block + 1))
                released.append(self._due(source, block))
            yield released


@dataclass(frozen=True)
class Timetable:
    """One period split into segments at `bounds`. `taken` counts each source's blocks scheduled before each segment."""

    pfair: PfairScheduler
    bounds: list[int]
    taken: np.ndarray

    @classmethod
    def build(cls, spark: SparkSession, quotas: Sequence[int]) -> "Timetable":
        """Build the timetable, outlining segments on executors and collecting only the outlines. Needs at least one quota."""
        pfair = PfairScheduler(quotas)
        num_tasks = task_count(spark)
        num_segments = min(
            max(num_tasks, pfair.period // rows_per_task(spark)),
            _MAX_CELLS // len(quotas),
            pfair.period,
        )
        bounds = [
            -(-segment * pfair.period // num_segments)
            for segment in range(num_segments + 1)
        ]

        @arrow_udf("array<array<int>>")
        def segment_outline(segments: pa.Array) -> pa.Array:
            outlines = [
                pfair.outline(*bounds[segment : segment + 2])
                for segment in segments.to_pylist()
            ]
            return pa.array(outlines, pa.list_(pa.list_(pa.int32())))

        collected = (
            spark.range(num_segments, numPartitions=min(num_segments, num_tasks))
            .select("id", segment_outline("id"))
            .toArrow()
        )
        return cls.chain(
            pfair, bounds, (outline.as_py() for outline in collected.sort_by("id")[1])
        )

    @classmethod
    def chain(
        cls,
        pfair: PfairScheduler,
        bounds: list[int],
        outlines: Iterable[Sequence[list[int]]],
    ) -> "Timetable":
        """Build the timetable from outlines by carrying pending blocks over from each segment to the next."""
        taken = np.zeros((len(pfair.quotas), len(bounds) - 1), np.int64)
        pending = []
        for segment, ((start, end), outline) in enumerate(
            zip(pairwise(bounds), outlines, strict=True)
        ):
            taken[:, segment] = pfair.released_before(start)
            taken[pending, segment] -= 1
            pending = pfair.left_waiting(end, pending, *outline)
        return cls(pfair, bounds, taken)

    def sources_in(self, segment: int) -> np.ndarray:
        """Return the source assigned to each slot of a segment."""
        start, end = self.bounds[segment : segment + 2]
        pending = np.flatnonzero(
            self.taken[:, segment] < self.pfair.released_before(start)
        )
        return np.fromiter(
            self.pfair.fill(start, end, pending.tolist()), np.int32, end - start
        )

    def blocks_before(self, slot: int) -> list[int]:
        """Return the number of blocks scheduled before `slot`, per source."""
        periods, slot_in_period = divmod(slot, self.pfair.period)
        segment = np.searchsorted(self.bounds, slot_in_period, "right") - 1
        counts_in_segment = np.bincount(
            self.sources_in(segment)[: slot_in_period - self.bounds[segment]],
            minlength=len(self.taken),
        )
        return (
            periods * np.array(self.pfair.quotas)
            + self.taken[:, segment]
            + counts_in_segment
        ).tolist()

    def first_gap(self, block_counts: Sequence[int]) -> int:
        """Return the first slot whose source has run out of blocks, given each source's block count."""
        periods, turns = np.divmod(block_counts, self.pfair.quotas)
        sources = np.flatnonzero(periods == periods.min())
        segments = self._stretches(sources, turns[sources])
        segment = segments.min()
        sources = sources[segments == segments.min()]
        slots, offsets = self._slots(segment)
        return int(
            periods.min() * self.pfair.period
            + slots[offsets[sources] + turns[sources]].min()
        )

    def columns(
        self, spark: SparkSession, source: Column, turn: Column
    ) -> tuple[Column, Column]:
        """Return two columns for a source's turn: the first slot of its segment, and its assigned slot.

        Repartition by the first before evaluating the second, so that each task schedules only a few segments.
        """
        broadcast_timetable = broadcast(spark, self)
        cache_size = max(2, _MAX_CACHED_SLOTS // self.bounds[1])

        @arrow_udf("long")
        def opening_slot(sources: pa.Array, turns: pa.Array) -> pa.Array:
            timetable = broadcast_timetable.value
            return pa.array(
                np.take(
                    timetable.bounds,
                    timetable._stretches(sources.to_numpy(), turns.to_numpy()),
                )
            )

        @arrow_udf("long")
        def own_slot(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            get_segment_slots = lru_cache(cache_size)(broadcast_timetable.value._slots)
            for batch in batches:
                sources, turns = (column.to_numpy() for column in batch)
                segments = broadcast_timetable.value._stretches(sources, turns)
                assigned_slots = np.empty(len(turns), np.int64)
                for segment, indices in _group_indices_by_value(segments):
                    slots, offsets = get_segment_slots(segment)
                    assigned_slots[indices] = slots[
                        offsets[sources[indices]] + turns[indices]
                    ]
                yield pa.array(assigned_slots)

        return opening_slot(source, turn), own_slot(source, turn)

    def _stretches(self, sources: np.ndarray, turns: np.ndarray) -> np.ndarray:
        segments = np.empty(len(turns), np.int64)
        for source, indices in _group_indices_by_value(sources):
            segments[indices] = (
                np.searchsorted(self.taken[source], turns[indices], "right") - 1
            )
        return segments

    def _slots(self, segment: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a segment's slots sorted by source and turn, and per-source offsets that map a turn to its index."""
        sources = self.sources_in(segment)
        source_starts = sizes_to_offsets(
            np.bincount(sources, minlength=len(self.taken))
        )[:-1]
        return (
            self.bounds[segment] + sources.argsort(kind="stable"),
            source_starts - self.taken[:, segment],
        )


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value paired with the indices where it occurs."""
    order = values.argsort()
    distinct_values, group_starts = np.unique(values[order], return_index=True)
    return zip(distinct_values.tolist(), np.split(order, group_starts)[1:], strict=True)
