from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tallyhouse.llm import buckets


def test_shuffle_relay_emits_records_before_consuming_all_input(monkeypatch):
    monkeypatch.setattr(buckets, "PACKED_AT_ONCE", 50_000)
    monkeypatch.setattr(
        buckets.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    route = buckets.ShuffleRoute(1200, fan_out=1024)
    send = route.sender(iter, lambda batch: [(batch["key"].to_numpy(), batch)])
    sent_batches = list(
        send(
            pa.record_batch({"key": keys})
            for keys in np.arange(100_000).reshape(20, -1)
        )
    )
    assert {len(blocks) for blocks in sent_batches} == {35}

    [relay], batch_iter = route.relays, iter(sent_batches)
    next(iter(relay(batch_iter)))
    assert len(list(batch_iter)) == 19


def test_each_key_maps_to_exactly_one_shard_and_shards_are_balanced():
    shard_masks = np.stack(
        [
            buckets.KeyShard(shard_id, 3).holds(np.arange(0, 90_000, 3))
            for shard_id in range(3)
        ]
    )
    assert (shard_masks.sum(axis=0) == 1).all() and shard_masks.sum(
        axis=1
    ).min() > 9_500
