"""Batch billions of small records into far fewer rows for shuffling.

The overhead of a Spark row far exceeds the size of a ten-byte record. Each task therefore batches
its records into one compressed *packet* per destination address. Spark shuffles the packets by
address, and the receiving task decodes them into a single NumPy array. Callers must choose enough
addresses to keep that array small.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support.arrays import find_runs
from tillroll.llm.support.tasks import arrow_schema, map_groups

# The last two columns hold per-record addresses and senders when these vary within a packet.
SCHEMA = "address long, sender long, payload binary, addresses binary, senders binary"
# Above this many addresses, packets become so small that a second shuffle is cheaper.
MAX_FAN_OUT = 1 << 14

# Takes an address and its records. Returns an indexer of the records to answer, and one reply each.
Responder = Callable[[int, np.ndarray], tuple[np.ndarray | slice, np.ndarray]]


class Route:
    """Routing plan for shuffling records of one dtype to zero-based addresses.

    Above ``MAX_FAN_OUT`` addresses, packets first go to a relay that covers an address range and
    rebatches the records of multiple senders. This keeps packets large regardless of corpus size.
    """

    def __init__(self, dtype: DTypeLike, num_addresses: int):
        self.record = np.dtype(dtype)
        self.addresses = num_addresses
        num_hops = max(1, math.ceil(math.log(num_addresses, MAX_FAN_OUT)))
        self._fan_out = math.ceil(num_addresses ** (1 / num_hops))
        self._spans = [self._fan_out**hop for hop in reversed(range(num_hops))]

    def send(self, records: np.ndarray, addresses: np.ndarray, sender: int) -> pa.Table:
        """Batch records into packets for the first hop."""
        return _build_packets(records, addresses, self._spans[0], sender)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Forward packets through any relay hops until each has its final address."""
        for range_size in self._spans[1:]:
            relay_key = F.xxhash64("address", F.floor(F.col("sender") / self._fan_out))
            forward = partial(self._forward, range_size)
            packets = map_groups(
                packets.withColumn("relay", relay_key), "relay", forward, SCHEMA
            )
        return packets

    def _forward(self, range_size: int, _: int, group: pa.Table) -> pa.Table:
        is_local_reply = pc.field("address") < 0
        in_transit = group.filter(~is_local_reply)
        records, senders = _open(in_transit, self.record)
        addresses = _concat_records(
            _unpack_payloads(in_transit["addresses"], "u4"), "u4"
        )
        relay_id = pc.min(group["sender"]).as_py() // self._fan_out
        forwarded = _build_packets(
            records, addresses, range_size, relay_id, senders=senders
        )
        return pa.concat_tables(
            [forwarded, group.filter(is_local_reply).drop_columns("relay")]
        )


def request_reply(
    packets: DataFrame, out: Route, reply_route: Route, responder: Responder
) -> DataFrame:
    """Group records by address, apply ``responder`` and route the replies back to the senders."""

    def handle_requests(address: int, group: pa.Table) -> pa.Table:
        if address < 0:
            return group
        records, senders = _open(group, out.record)
        answered, replies = responder(address, records)
        return reply_route.send(replies, senders[answered], address)

    replies = reply_route.deliver(
        map_groups(out.deliver(packets), "address", handle_requests, SCHEMA)
    )
    reply_address = F.when(F.col("address") < 0, F.col("sender")).otherwise(
        F.col("address")
    )
    return replies.withColumn("address", reply_address)


def settled(replies: np.ndarray, sender: int) -> pa.Table:
    """Wrap locally computed replies in a packet that :func:`request_reply` returns to the sender."""
    return _packet_table([~sender], sender, {"payload": [pack(replies)]})


def receive(packets: pa.Table, dtype: DTypeLike) -> np.ndarray:
    """Decode delivered packets into a single array of records."""
    return _concat_records(_unpack_payloads(packets["payload"], dtype), dtype)


def make_records(dtype: DTypeLike, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack(records: np.ndarray) -> bytes:
    """Byte-shuffle an array (group bytes by position in the record) and compress it with zstd."""
    byte_planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return zstandard.compress(np.ascontiguousarray(byte_planes).ravel(), level=1)


def unpack(payload: bytes, dtype: DTypeLike) -> np.ndarray:
    """Decode a payload produced by :func:`pack` into a flat array."""
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def _build_packets(
    records: np.ndarray,
    addresses: np.ndarray,
    range_size: int,
    sender: int,
    **columns: np.ndarray
) -> pa.Table:
    """Build one packet per non-empty range of ``range_size`` addresses."""
    columns["payload"] = records
    if range_size > 1:
        columns["addresses"], addresses = (
            addresses.astype("u4"),
            addresses // range_size,
        )
    sort_keys = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    starts, _ = find_runs(sort_keys[order])
    packed = {
        name: [pack(chunk) for chunk in np.split(values.take(order), starts)[1:]]
        for name, values in columns.items()
    }
    return _packet_table(sort_keys[order[starts]].tolist(), sender, packed)


def _open(packets: pa.Table, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets into their records and the original sender of each record."""
    chunks = _unpack_payloads(packets["payload"], dtype)
    if packets["senders"].null_count:
        senders = np.repeat(
            packets["sender"].to_numpy(), [len(chunk) for chunk in chunks]
        )
    else:
        senders = _concat_records(_unpack_payloads(packets["senders"], "i8"), "i8")
    return _concat_records(chunks, dtype), senders


def _unpack_payloads(payloads: pa.ChunkedArray, dtype: DTypeLike) -> list[np.ndarray]:
    return [unpack(payload.as_py(), dtype) for payload in payloads]


def _concat_records(chunks: list[np.ndarray], dtype: DTypeLike) -> np.ndarray:
    byte_views = [chunk.view(np.uint8) for chunk in chunks]
    return np.concatenate([np.empty(0, np.uint8), *byte_views]).view(dtype)


def _packet_table(
    addresses: list[int], sender: int, packed: dict[str, list[bytes]]
) -> pa.Table:
    count = len(addresses)
    schema = arrow_schema(SCHEMA)
    columns = {"address": addresses, "sender": [sender] * count} | packed
    return pa.table(
        [columns.get(name, [None] * count) for name in schema.names], schema=schema
    )
