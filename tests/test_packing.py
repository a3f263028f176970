import numpy as np

from edgewarden.plans.packing import pack_arrays, unpack_arrays


def test_pack_unpack_round_trip_is_bit_exact():
    arrays = [
        np.array([0.1, -0.0, np.nan, -np.inf, 5e-324]),
        np.array([-(2**63), 2**63 - 1]),
        np.zeros(0, np.int16),
        np.arange(300_000, dtype=np.uint32)[::3],
        np.array([True, False]),
    ]
    restored = unpack_arrays(pack_arrays(arrays))
    assert [(a.dtype, a.tobytes()) for a in restored] == [
        (a.dtype, a.tobytes()) for a in arrays
    ]
    assert unpack_arrays(pack_arrays([])) == []


def test_packing_compresses_unused_bytes():
    numbers = np.random.default_rng(0).integers(2**16, size=10_000) << 24
    assert len(pack_arrays([numbers])) < 2.1 * len(numbers)
