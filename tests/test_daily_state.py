"""The state behind the daily sales: many orders share one."""

import pandas as pd

from orderlens.streaming.feeds import replace_orders


class State:
    """As much of Spark's group state as the function uses."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def landed(*rows):
    # Made-up orders: id, version, day and total.
    return pd.DataFrame([(o, version, 0, version, day, total, True, True) for o, version, day, total in rows],
                        columns=["order_id", "version", "fetched", "landing", "day", "total", "has_total", "kept"])


def changes(state, *frames):
    return sorted(row for out in replace_orders((0,), iter(frames), state) for row in out.itertuples(index=False, name=None))


def test_orders_that_share_a_state_change_their_own_days():
    state = State()
    assert changes(state, landed(("a", 1, 10, 5), ("b", 4, 10, 7)), landed(("a", 2, 11, 6))) == [(10, 1, 7, 1), (11, 1, 6, 1)]
    assert changes(state, landed(("a", 1, 10, 5), ("b", 4, 10, 7))) == []  # older and repeated versions
    assert changes(state, landed(("b", 5, 12, 8), ("c", 1, 10, 1))) == [(10, -1, -7, -1), (10, 1, 1, 1), (12, 1, 8, 1)]
