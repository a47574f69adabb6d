from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from jobsieve.llm.parcels import MessageRouter, deserialize_messages


@pytest.mark.parametrize("n_groups, hops", [(1, 2), (4, 2), (5, 2), (16, 2), (30, 3)])
def test_router_delivers_all_items_within_fan_out_limit(n_groups, hops):
    router = MessageRouter(n_groups, n_tasks=1, fan_out=4)
    group_ids = np.arange(n_groups, dtype=np.int32)
    items_by_group = {
        n: pa.table({"to": group_ids, "sender": [n] * n_groups})
        for n in range(n_groups)
    }
    for hop in range(hops):
        received = defaultdict(list)
        for group, items in items_by_group.items():
            messages = router.send(items, group, hop)
            assert len(messages) <= 4 and len(items) <= 2 * n_groups
            for i, receiver in enumerate(messages["group"].to_pylist()):
                received[receiver].append(messages[i : i + 1])
        items_by_group = {
            group: deserialize_messages(pa.concat_tables(tables))
            for group, tables in received.items()
        }
    assert sorted(items_by_group) == list(group_ids)
    for group, items in items_by_group.items():
        assert items.sort_by("sender").to_pylist() == [
            {"to": group, "sender": n} for n in group_ids
        ]
