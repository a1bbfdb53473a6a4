"""Bootstrap sample counts per tree and row: Poisson(1) draws from a WELL19937c stream.

A seed produces the same samples here as in ``RandomForestRegressor``, which uses this generator
(Panneton, L'Ecuyer and Matsumoto, 2006). NumPy lacks it, and each word depends on the previous one,
so the stream is split by jump-ahead (Haramoto et al., 2008) into substreams (lanes) that advance
together. A state has shape (624, lanes), oldest word first. GF(2) polynomials are stored as ints.
"""

import math

import numpy as np

_WORDS, _DEGREE = 624, 19937
# Apart from the latest word, a step only reads words generated at least 70 steps earlier.
_STEPS = 64
_LANES = 256
# A lane may start in the middle of a Poisson draw. Any uniform below 1/e ends a draw and so
# synchronises the lane; the probability of none occurring during this burn-in is below 1e-25.
_RUN_IN = 128


def _seed_state(seed: int) -> np.ndarray:
    words = [seed >> 32 & 0xFFFFFFFF, seed & 0xFFFFFFFF]
    for position in range(2, _WORDS):
        signed = (words[-2] ^ 0x80000000) - 0x80000000
        words.append((1812433253 * (signed ^ signed >> 30) + position) & 0xFFFFFFFF)
    return np.array(words[::-1], np.uint32)[:, None]


def _advance_state(state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the state after ``_STEPS`` steps and the untempered words those steps generate."""
    v_m1, v_m2, v_m3, second_oldest, oldest = (
        state[-1 - k :][:_STEPS] for k in (70, 179, 449, 622, 623)
    )
    z1_partial = v_m1 ^ v_m1 >> 27
    z2 = v_m2 >> 9 ^ v_m3 ^ v_m3 >> 1
    z3_partial = z1_partial ^ z2
    words = (
        oldest & 0x80000000
        ^ second_oldest & 0x7FFFFFFF
        ^ z1_partial << 9
        ^ z2 << 21
        ^ z3_partial >> 21
    )
    # Python ints would be converted on every iteration, which costs more than the shift itself.
    latest, shift_25, shift_9, shift_21 = state[-1], *(
        np.array(bits, np.uint32) for bits in (25, 9, 21)
    )
    for word in words:
        mixed = latest ^ latest << shift_25
        word ^= mixed << shift_9
        word ^= mixed >> shift_21
        latest = word
    previous = np.concatenate([state[-1:], words[:-1]])
    return (
        np.concatenate(
            [state[_STEPS:-1], z3_partial ^ previous ^ previous << 25, words[-1:]]
        ),
        words,
    )


def characteristic_polynomial() -> int:
    """Compute the characteristic polynomial by running Berlekamp-Massey on each word's low bit."""
    state, bits = _seed_state(1), []
    while len(bits) < 2 * _DEGREE:
        state, words = _advance_state(state)
        bits += (words[:, 0] & 1).tolist()
    current = 1
    previous = 1
    length = 0
    bit_history = 0
    for position, bit in enumerate(bits):
        bit_history = bit_history << 1 | bit
        previous = previous << 1
        if (current & bit_history).bit_count() & 1:
            corrected = current ^ previous
            if 2 * length <= position:
                previous, length = current, position + 1 - length
            current = corrected
    return int(f"{current:0{length + 1}b}"[::-1], 2)


def _square_mod(polynomial: int, modulus: int, shift: int = 0) -> int:
    """Return ``polynomial^2 * x^shift`` mod ``modulus``. Squaring interleaves bits with zeros."""
    square = int(f"{polynomial:b}", 4) << shift
    while (excess := square.bit_length() - modulus.bit_length()) >= 0:
        square ^= modulus << excess
    return square


def _jump_ahead(state: np.ndarray, polynomial: int) -> np.ndarray:
    """Return the XOR of the states n steps ahead, over all terms x^n of the jump polynomial."""
    history = np.zeros_like(state[:-1])
    latest = np.zeros_like(state[-1:])
    while polynomial:
        next_state, words = _advance_state(state)
        histories = np.concatenate([state[:_STEPS], next_state[:-1]])
        terms = polynomial & (1 << _STEPS) - 1
        for step, word in enumerate([state[-1], *words[:-1]]):
            if terms >> step & 1:
                history ^= histories[step : step + _WORDS - 1]
                latest ^= word
        state = next_state
        polynomial = polynomial >> _STEPS
    return np.concatenate([history, latest])


def _substream_states(seed: int, distance: int, modulus: int) -> np.ndarray:
    """Return each lane's initial state, spaced ``distance`` words apart in the stream."""
    state, polynomial = _seed_state(seed), 1
    for bit in f"{distance:b}":
        polynomial = _square_mod(polynomial, modulus, int(bit))
    while state.shape[1] < _LANES:
        state = np.hstack([state, _jump_ahead(state, polynomial)])
        polynomial = _square_mod(polynomial, modulus)
    return state


def poisson_counts(seed: int, size: int, modulus: int) -> np.ndarray:
    """Return the first ``size`` Poisson(1) counts for ``seed``.

    A count is the number of uniforms that can be multiplied before their product falls below 1/e.
    ``modulus`` is the :func:`characteristic_polynomial`.
    """
    # A count consumes two uniforms on average. The margin is over ten standard deviations.
    lane_length = _STEPS * math.ceil(
        (2 * size + 12 * math.sqrt(size)) / (_LANES * _STEPS)
    )
    state = _substream_states(seed, 2 * lane_length, modulus)
    draw_continues = np.empty((_LANES, _RUN_IN + lane_length), bool)
    product = ones = np.ones(_LANES)
    threshold = ones * math.exp(-1)
    for start in range(0, _RUN_IN + lane_length, _STEPS // 2):
        state, words = _advance_state(state)
        words ^= words << 7 & 0xE46E1700
        words ^= words << 15 & 0x9B868000
        words >>= 6
        products = words[::2] * 2.0**-26 + words[1::2] * 2.0**-52
        for uniform in products:
            uniform *= product
            product = np.where(uniform < threshold, ones, uniform)
        draw_continues[:, start : start + len(products)] = (products >= threshold).T

    counts = np.empty(size, np.uint8)
    filled = 0
    last_end = -1
    for lane in (draw_continues[0], *draw_continues[1:, _RUN_IN:]):
        draw_ends = np.flatnonzero(~lane)
        lane_counts = (np.diff(draw_ends, prepend=last_end) - 1)[: size - filled]
        counts[filled : filled + len(lane_counts)] = lane_counts
        filled = filled + len(lane_counts)
        last_end = draw_ends[-1] - len(lane)
    return counts
