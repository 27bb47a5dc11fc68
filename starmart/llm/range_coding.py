"""Lossless compression of token id blocks using context mixing and range coding.

A block is split into lanes of consecutive ids that are processed in lockstep, so NumPy can
vectorize each step across lanes. Each lane has its own range coder. All lanes share one adaptive
model, which is reset for each block and updated after each step. Integer-only arithmetic makes
decoding deterministic across platforms.
"""

import struct

import numpy as np

IDS_PER_LANE = 512
HEADER = struct.Struct("<II")  # number of ids, alphabet size

# Probabilities are fixed-point: a mixing weight times a frequency, with these bit widths.
WEIGHT_BITS = 8
FREQUENCY_BITS = 20
PRECISION = WEIGHT_BITS + FREQUENCY_BITS
MAX_ALPHABET = 1 << (FREQUENCY_BITS - 1)

PAIR_SLOTS = 1 << 18
PAIR_MULTIPLIER = 0x9E3779B1
MAX_CONFIDENCE = 3
RECOUNT_STEPS = 64


def encode_ids(ids: np.ndarray) -> bytes:
    """Encode ids as a header, a 16-bit word count per lane, then each lane's 32-bit words."""
    alphabet_size = int(ids.max()) + 1
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"token ids must be below {MAX_ALPHABET}")
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    )
    model = ContextMixer(n_lanes, alphabet_size)
    encoder = RangeEncoder(n_lanes, n_steps)
    for step_ids in ids_by_step:
        current_ids = step_ids.astype(np.int64)
        encoder.narrow(*model.interval(current_ids))
        model.learn(current_ids)
    lane_sizes, words = encoder.finish()
    return (
        HEADER.pack(len(ids), alphabet_size)
        + lane_sizes.astype("<u2").tobytes()
        + words.tobytes()
    )


def decode_ids(payload: bytes) -> np.ndarray:
    n_ids, alphabet_size = HEADER.unpack_from(payload)
    n_lanes, n_steps = _lane_shape(n_ids)
    lane_sizes = np.frombuffer(payload, "<u2", n_lanes, HEADER.size)
    words = np.frombuffer(payload, "<u4", offset=HEADER.size + lane_sizes.nbytes)
    model = ContextMixer(n_lanes, alphabet_size)
    decoder = RangeDecoder(lane_sizes.astype(np.int64), words)
    ids_by_step = np.empty((n_steps, n_lanes), np.uint32)
    for step_ids in ids_by_step:
        step_ids[:] = current_ids = model.ids_at(decoder.targets())
        decoder.narrow(*model.interval(current_ids))
        model.learn(current_ids)
    return ids_by_step.T.ravel()[:n_ids]


class ContextMixer:
    """Model each lane's next-id distribution as a weighted mixture of three predictors.

    The order-1 and order-2 models each predict a single id, the usual successor of the previous one
    or two ids, and gain confidence with each hit. The order-0 model tracks the frequencies of ids
    that both missed. Mixing weights are running hit rates, conditioned on the confidence of the two
    predictions and on whether they agree.
    """

    def __init__(self, n_lanes: int, alphabet_size: int):
        self._alphabet, self._steps = alphabet_size, 0
        self._successors = np.zeros(
            alphabet_size + PAIR_SLOTS, np.int32
        )  # id << 2 | confidence
        self._hits = np.ones(
            (3, 2 * (MAX_CONFIDENCE + 1) ** 2), np.int64
        )  # [order, mixing context]
        self._counts = np.zeros(alphabet_size, np.int64)
        self._missed = [np.zeros(0, np.int64)]
        self._last = np.zeros(n_lanes, np.int64)
        self._recount()
        self._predict(self._last)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of all smaller ids and of each id, scaled by 2 ** PRECISION."""
        mass_below = self._mass * (self._guess < ids)
        mass_equal = self._mass * (self._guess == ids)
        cumulative = (
            self._weight * self._below.take(ids) + mass_below[0] + mass_below[1]
        )
        width = self._weight * self._frequency.take(ids) + mass_equal[0] + mass_equal[1]
        return cumulative.astype(np.uint64), width.astype(np.uint64)

    def ids_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets.

        Subtracts the order-1 and order-2 probability mass, then looks up the order-0 table.
        """
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(self._alphabet, dtype=np.int32), self._frequency
            )
        order1_is_greater = self._guess[0] > self._guess[1]
        starts = self._weight * self._below.take(self._guess)
        starts[0] += self._mass[1] * order1_is_greater
        starts[1] += self._mass[0] * ~order1_is_greater
        mass_below = np.minimum(np.maximum(targets - starts, 0), self._mass)
        return self._id_at.take(
            (targets - mass_below[0] - mass_below[1]) // self._weight
        ).astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        ids_int32 = ids.astype(np.int32)
        is_hit = self._guess == ids_int32
        confidence = np.minimum(self._trust + is_hit * np.int32(2) - 1, MAX_CONFIDENCE)
        predictions = self._guess + (ids_int32 - self._guess) * (confidence < 0)
        self._successors.put(self._slots, predictions << 2 | np.maximum(confidence, 0))

        hit_order = np.maximum(is_hit[0], is_hit[1] * np.int8(2))
        outcomes = self._situation + hit_order.astype(np.int64) * self._hits.shape[1]
        self._hits += np.bincount(outcomes, minlength=self._hits.size).reshape(
            self._hits.shape
        )
        self._missed.append(ids.compress(hit_order == 0))
        self._steps += 1
        if self._steps % RECOUNT_STEPS == 0 or self._steps.bit_count() == 1:
            self._recount()
        self._predict(ids)

    def _predict(self, last_ids: np.ndarray) -> None:
        pair_hash = (self._last * PAIR_MULTIPLIER + last_ids) & (PAIR_SLOTS - 1)
        self._last, self._slots = last_ids, np.array(
            [last_ids, self._alphabet + pair_hash]
        )
        entries = self._successors.take(self._slots)
        self._guess, self._trust = entries >> 2, entries & MAX_CONFIDENCE
        predictions_agree = self._guess[0] == self._guess[1]
        self._situation = (
            self._trust[0] << 3 | self._trust[1] << 1 | predictions_agree
        ).astype(np.int64)
        weights = self._hits * ((1 << WEIGHT_BITS) - 1) // self._hits.sum(axis=0)
        prediction_weights = weights[1:].astype(np.int32).take(self._situation, axis=1)
        self._weight = (
            (1 << WEIGHT_BITS) - prediction_weights[0] - prediction_weights[1]
        )
        self._mass = prediction_weights << FREQUENCY_BITS

    def _recount(self) -> None:
        self._counts += np.bincount(
            np.concatenate(self._missed), minlength=self._alphabet
        )
        self._missed = []
        smoothed = self._counts * 16 + 1
        available_mass = (1 << FREQUENCY_BITS) - self._alphabet
        self._frequency = (smoothed * available_mass // smoothed.sum() + 1).astype(
            np.int32
        )
        self._below = np.cumsum(self._frequency, dtype=np.int32) - self._frequency
        self._id_at = None


class RangeEncoder:
    """One 64-bit range encoder per lane, emitting 32-bit words with carry propagation."""

    def __init__(self, n_lanes: int, n_steps: int):
        self._low = np.zeros(n_lanes, np.uint64)
        self._range = np.full(n_lanes, 2**64 - 1, np.uint64)
        self._by_lane = np.zeros((n_lanes, n_steps + 2), "<u4")
        self._words = self._by_lane.reshape(-1)
        self._first = np.arange(n_lanes) * (n_steps + 2)
        self._next = self._first.copy()

    def narrow(self, cumulative: np.ndarray, width: np.ndarray) -> None:
        scale = self._range >> PRECISION
        low = self._low + scale * cumulative
        carry_offsets = self._next.compress(low < self._low)
        while carry_offsets.size:
            carry_offsets -= 1
            self._words[carry_offsets] += 1
            carry_offsets = carry_offsets[self._words[carry_offsets] == 0]
        self._low, self._range = low, scale * width
        self._write(np.flatnonzero(self._range < 2**32))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the word count per lane and all words in lane order."""
        for _ in range(2):
            self._write(np.arange(len(self._low)))
        lane_sizes = self._next - self._first
        return (
            lane_sizes,
            self._by_lane[np.arange(self._by_lane.shape[1]) < lane_sizes[:, None]],
        )

    def _write(self, lanes: np.ndarray) -> None:
        offsets, low = self._next[lanes], self._low[lanes]
        self._words[offsets] = low >> 32
        self._next[lanes], self._low[lanes] = offsets + 1, low << 32
        self._range[lanes] <<= 32


class RangeDecoder:
    def __init__(self, lane_sizes: np.ndarray, words: np.ndarray):
        starts = np.cumsum(lane_sizes) - lane_sizes
        self._words = words.astype(np.uint64)
        self._code = self._words[starts] << 32 | self._words[starts + 1]
        self._next = starts + 2
        self._range = np.full(len(lane_sizes), 2**64 - 1, np.uint64)

    def targets(self) -> np.ndarray:
        return (self._code // (self._range >> PRECISION)).astype(np.int32)

    def narrow(self, cumulative: np.ndarray, width: np.ndarray) -> None:
        scale = self._range >> PRECISION
        self._code, self._range = self._code - scale * cumulative, scale * width
        lanes = np.flatnonzero(self._range < 2**32)
        offsets = self._next[lanes]
        self._next[lanes], self._code[lanes] = (
            offsets + 1,
            self._code[lanes] << 32 | self._words[offsets],
        )
        self._range[lanes] <<= 32


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)
