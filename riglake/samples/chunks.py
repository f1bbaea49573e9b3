"""Sequence specs that partition recordings into chunks, so a long recording can be processed in parallel."""

from riglake.functions.numbers import NANOS_PER_SECOND
from riglake.operators.sequences import SequenceSpec

# At a 10 Hz sample rate, both sizes give a few thousand rows per chunk.
CHUNK_FRAMES = 4096
CHUNK_NS = 300 * NANOS_PER_SECOND


def sequence_by_frame(*keys: str) -> SequenceSpec:
    return SequenceSpec(keys, "frame_number", CHUNK_FRAMES)


def sequence_by_time(*keys: str) -> SequenceSpec:
    return SequenceSpec(keys, "timestamp_ns", CHUNK_NS)
