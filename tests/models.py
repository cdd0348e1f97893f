"""Slow, simple reference implementations of the order-dependent jobs, run record by record without Spark."""

import json
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from weirline.records import RECORD_COLUMNS

Record = namedtuple("Record", RECORD_COLUMNS)
Fractional = namedtuple("Fractional", "as_written")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def load_records(data_dir: str, table: str = "input_records") -> list[Record]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(RECORD_COLUMNS))
    return [Record(**row) for row in rows.to_pylist()]


def to_epoch_ms(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def in_arrival_order(records) -> list[Record]:
    deduplicated = {record[:2]: Record(*record) for record in records}
    return sorted(
        deduplicated.values(), key=lambda record: (record.arrived_at, *record[:2])
    )


def parse_json_object(text: str | None) -> dict | None:
    """Parse a JSON object without losing numeric precision, or return None if the text is not a valid object."""
    try:
        document = json.loads(text, parse_float=Fractional, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def category_of(record: Record) -> str | None:
    category = (parse_json_object(record.record_value) or {}).get("category")
    return category if isinstance(category, str) else None


def partition_for_key(key: str, partitions: int) -> int:
    """Return the key's partition, using its 32-bit MurmurHash2 with the sign bit cleared."""
    data, multiplier = key.encode(), 0x5BD1E995
    state = 0x9747B28C ^ len(data)
    tail_start = len(data) // 4 * 4
    for start in range(0, tail_start, 4):
        word = int.from_bytes(data[start : start + 4], "little") * multiplier % 2**32
        state = (state * multiplier ^ (word ^ word >> 24) * multiplier) % 2**32
    if tail_start < len(data):
        state = (
            (state ^ int.from_bytes(data[tail_start:], "little")) * multiplier % 2**32
        )
    state = (state ^ state >> 13) * multiplier % 2**32
    return (state ^ state >> 15) % 2**31 % partitions


class WindowModel:
    """Reference model that computes every output of windowed counting, one record at a time."""

    def __init__(
        self,
        records,
        size=4000,
        grace=0,
        hold=4000,
        shared_clock=False,
        partitions=None,
    ):
        self.late = []
        self.changes = []
        self.closed = []
        self.released = []
        stream_times, counts = {}, Counter()
        open_windows = defaultdict(set)
        suppressed_since = defaultdict(dict)
        for record in in_arrival_order(records):
            if (category := category_of(record)) is None:
                continue
            clock_key, event_time = None if shared_clock else category, to_epoch_ms(
                record.created_at
            )
            if partitions:
                clock_key = partition_for_key(category, partitions)
            stream_time = stream_times[clock_key] = max(
                event_time, stream_times.get(clock_key, event_time)
            )
            window_start = event_time // size * size
            window = (category, window_start, window_start + size)
            if window_start + size + grace <= stream_time:
                self.late.append((*record[:2], stream_time))
            else:
                counts[window] += 1
                self.changes.append((*record[:2], *window, counts[window]))
                open_windows[clock_key].add(window)
                suppressed_since[clock_key].setdefault(window, event_time)
            for closed_window in [
                w for w in open_windows[clock_key] if w[2] + grace <= stream_time
            ]:
                open_windows[clock_key].remove(closed_window)
                self.closed.append((*closed_window, counts[closed_window], stream_time))
            for due_window in [
                w
                for w, since in suppressed_since[clock_key].items()
                if since + hold <= stream_time
            ]:
                del suppressed_since[clock_key][due_window]
                self.released.append((*due_window, counts[due_window], stream_time))


def expected_counter_output(records, flush_at=10, drop_every=3) -> dict:
    """Map (partition, offset) to the emitted key, counter and parsed value."""
    keys_by_partition, emitted = defaultdict(set), {}
    for record in sorted(in_arrival_order(records), key=lambda record: record[:2]):
        document = parse_json_object(record.record_value)
        if record.record_key is None or document is None:
            continue
        seen_keys = keys_by_partition[record.partition_id]
        seen_keys.add(record.record_key)
        if len(seen_keys) % flush_at == 0:
            seen_keys.clear()
            emitted[record[:2]] = ("doomedk", None, "doomedv")
        elif len(seen_keys) % drop_every:
            emitted[record[:2]] = (
                record.record_key,
                str(len(seen_keys)),
                {**document, "counter": str(len(seen_keys))},
            )
    return emitted


def expected_cluster_members(records, batch_ms=5000) -> dict:
    """Map (partition, offset) to the batch, category, member number, cluster size, key and parsed payload."""
    clusters = defaultdict(list)
    for record in in_arrival_order(records):
        document = parse_json_object(record.record_value)
        if document is not None and isinstance(document.get("category"), str | None):
            cluster_key = (
                to_epoch_ms(record.arrived_at) // batch_ms * batch_ms,
                document.get("category"),
            )
            clusters[cluster_key].append(
                (record, {**document, "origKey": record.record_key})
            )
    return {
        record[:2]: (
            *cluster_key,
            member_number,
            len(members),
            record.record_key,
            payload,
        )
        for cluster_key, members in clusters.items()
        for member_number, (record, payload) in enumerate(members, 1)
    }


def expected_polls(records, period_ms, max_records) -> list[tuple]:
    pending, polls = in_arrival_order(records), []
    poll_time = to_epoch_ms(pending[0].arrived_at) // period_ms * period_ms
    while pending:
        poll_time += period_ms
        backlog = sum(to_epoch_ms(record.arrived_at) < poll_time for record in pending)
        if batch_size := min(backlog, max_records):
            polls.append(
                (
                    poll_time,
                    batch_size,
                    *pending[0][:2],
                    poll_time - to_epoch_ms(pending[0].arrived_at),
                    backlog - batch_size,
                )
            )
            del pending[:batch_size]
    return polls
