"""The stateful processor of the streaming interval join, batch by batch."""

import random
from types import SimpleNamespace

import pandas as pd

from orderlake.streaming.interval_join import PairWithin


class Memory:
    """Stands in for the state store and its timers; counts the writes."""

    def __init__(self):
        self.values, self.timers, self.writes = {}, set(), 0

    def getMapState(self, name, key_schema, value_schema):
        return SimpleNamespace(
            keys=lambda: iter(list(self.values)), getValue=self.values.get, updateValue=self.write, removeKey=self.values.pop)

    def write(self, key, value):
        self.values[key], self.writes = value, self.writes + 1

    def registerTimer(self, at):
        self.timers.add(at)


def test_pairs_across_batches_are_found_once_with_one_write_per_batch():
    # Made-up headers and lines of 20 orders within two minutes, in any order, in six batches.
    chance = random.Random(2)
    blank = dict(user_id="u", order_status=1, create_time="t", product_id="p", product_num=1, product_price=5, detail_amount=5)
    rows = [dict(blank, bucket=3, order_id=f"o{chance.randrange(20)}", slice=0, at_us=chance.randrange(120) * 1_000_000,
                 is_header=chance.random() < 0.3, detail_id=f"d{i}", create_time=f"t{i}") for i in range(1200)]
    headers, lines = [r for r in rows if r["is_header"]], [r for r in rows if not r["is_header"]]
    want = sorted((h["create_time"], ln["detail_id"], max(h["at_us"], ln["at_us"])) for h in headers for ln in lines
                  if h["order_id"] == ln["order_id"] and -5_000_000 <= ln["at_us"] - h["at_us"] <= 3_000_000)
    memory, got = Memory(), []
    processor = PairWithin(5_000_000, 3_000_000)
    processor.init(memory)
    for start in range(0, len(rows), 200):
        frame = pd.DataFrame(rows[start : start + 200])
        for pairs in processor.handleInputRows((3,), iter([frame[:90], frame[90:]]), None):
            got += zip(pairs["create_time"], pairs["detail_id"], pairs["at_us"].tolist())
    assert sorted(got) == want and want
    assert memory.writes == 6
    # The state is empty once the watermark has passed all possible partners.
    for at in sorted(memory.timers):
        processor.handleExpiredTimer((3,), None, SimpleNamespace(getExpiryTimeInMs=lambda: at))
    assert not memory.values
