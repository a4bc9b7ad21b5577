"""The stateful processor of the streaming deduplication, batch by batch."""

import random
from types import SimpleNamespace

import pandas as pd

from orderlake.streaming.dedup import KeepFirstWithin


class Memory:
    """Stands in for the state store and its timers; counts the writes."""

    def __init__(self):
        self.value, self.timers, self.writes = None, set(), 0

    def getValueState(self, name, schema):
        return SimpleNamespace(get=lambda: self.value, update=self.write, clear=lambda: setattr(self, "value", None))

    def write(self, value):
        self.value, self.writes = value, self.writes + 1

    def registerTimer(self, at):
        self.timers.add(at)

    def deleteTimer(self, at):
        self.timers.remove(at)


def test_a_bucket_of_many_keys_is_written_once_per_batch():
    # Made-up repeats of 300 keys over five hours, in six batches; the watermark follows two hours behind.
    chance = random.Random(1)
    rows = sorted((chance.randrange(18_000) * 1_000_000 + 1, chance.randrange(3), i, f"k{chance.randrange(300)}") for i in range(3000))
    memory = Memory()
    processor = KeepFirstWithin("order_id", ["order_id", "event_ts", "partition", "offset"])
    processor.init(memory)
    got, last, want = [], {}, []
    for at, partition, offset, key in rows:
        if key not in last or at - last[key] >= 3_600_000_000:
            last[key] = at
            want.append(offset)
    for start in range(0, len(rows), 500):
        part = rows[start : start + 500]
        watermark = max(part[0][0] // 1000 - 7_200_000, 0)
        frame = pd.DataFrame(part, columns=["at_us", "partition", "offset", "order_id"]).sample(frac=1, random_state=start)
        clock = SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark)
        for kept in processor.handleInputRows((7,), iter([frame[:200], frame[200:]]), clock):
            got += kept["offset"].tolist()
    assert got == want
    assert memory.writes <= 6 and len(memory.timers) == 1
    late = pd.DataFrame([(5, 0, 9999, "new")], columns=["at_us", "partition", "offset", "order_id"])
    assert not list(processor.handleInputRows((7,), iter([late]), SimpleNamespace(getCurrentWatermarkInMs=lambda: 1)))
    processor.handleExpiredTimer((7,), None, None)
    assert memory.value is None
