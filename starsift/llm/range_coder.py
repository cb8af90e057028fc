"""Adaptive range coding of one block of symbols, using a mixture of three context models.

Order 0 tracks the frequency of every symbol seen so far. Orders 1 and 2 each predict the symbol that
usually follows the previous one or two symbols. The coding distribution is a weighted sum of the
three, with weights learned for every combination of the two predictions' confidence and agreement.
The decoder rebuilds the same model from its output using exact arithmetic, so no model is stored.

A block is split into lanes that advance in lockstep. Each lane has its own range coder and all
share one model, so every step vectorizes into a few array operations.
"""

import numpy as np

SYMBOLS_PER_LANE = 512
MAX_LANES = 4096
MAX_ALPHABET = 1 << 21
# Probabilities are fixed-point values scaled by 2 ** 30, and a lane's range is kept above 2 ** 32.
PROBABILITY_BITS = 30
WORD_BITS = 32
ORDER2_SLOTS = 1 << 17
ORDER2_MULTIPLIER = 40_503
STEPS_PER_REFRESH = 32

# A slot packs a predicted symbol with a confidence counter in its low bits. A hit raises the counter
# more than a miss lowers it. CONFIDENCE_CHANGE is indexed by 2 * confidence + hit.
CONFIDENCE_BITS = 4
MAX_CONFIDENCE = (1 << CONFIDENCE_BITS) - 1
CONFIDENCE_CHANGE = np.array(
    [
        (-1, min(4, MAX_CONFIDENCE - confidence))
        for confidence in range(MAX_CONFIDENCE + 1)
    ],
    np.int32,
).ravel()
NUM_CONFIDENCE_STATES = 2 << 2 * CONFIDENCE_BITS


def encode(symbols: np.ndarray, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode symbols below ``alphabet_size``, returning 32-bit code words and per-lane word counts."""
    num_lanes = min(max(1, len(symbols) // SYMBOLS_PER_LANE), MAX_LANES)
    num_steps = -(-len(symbols) // num_lanes)
    padded = np.pad(
        symbols.astype(np.int32, copy=False), (0, num_lanes * num_steps - len(symbols))
    )
    model = _MixtureModel(alphabet_size, num_lanes)
    encoder = _Encoder(num_lanes, num_steps)
    for row in padded.reshape(num_lanes, num_steps).T.copy():
        model.predict()
        encoder.narrow(*model.observe(row))
    return encoder.finish()


def decode(
    words: np.ndarray, lane_sizes: np.ndarray, count: int, alphabet_size: int
) -> np.ndarray:
    """Decode the output of ``encode`` back into the original ``count`` symbols."""
    num_lanes = len(lane_sizes)
    decoded = np.empty((-(-count // num_lanes), num_lanes), np.int32)
    model = _MixtureModel(alphabet_size, num_lanes)
    decoder = _Decoder(words, lane_sizes)
    for row in decoded:
        model.predict()
        row[:] = symbols = model.symbols_at(decoder.positions())
        decoder.narrow(*model.observe(symbols))
    return decoded.T.ravel()[:count]


def _take(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up indices known to be in bounds, using ``wrap`` as NumPy's cheapest bounds mode."""
    return table.take(indices, mode="wrap")


class _ContextPredictor:
    """Predicts the most likely next symbol for each context using a running majority vote."""

    def __init__(self, num_contexts: int, num_lanes: int):
        self._slots = np.zeros(num_contexts, np.int32)
        self.contexts = np.zeros(num_lanes, np.int64)

    def predict(self) -> None:
        self._current = _take(self._slots, self.contexts)
        self.symbols = self._current >> CONFIDENCE_BITS
        self.confidence = self._current & MAX_CONFIDENCE

    def observe(self, symbols: np.ndarray, next_contexts: np.ndarray) -> np.ndarray:
        """Update the predictor with the observed symbols and return a hit flag per lane."""
        hits = (self.symbols == symbols).astype(np.int32)
        transitions = self.confidence + self.confidence + hits
        updated = self._current + _take(CONFIDENCE_CHANGE, transitions)
        # When several lanes share a context, the last write wins.
        self._slots[self.contexts] = updated + (transitions == 0) * (
            (symbols << CONFIDENCE_BITS) - updated
        )
        self.contexts = next_contexts
        return hits


class _MixtureModel:
    """Model shared by all lanes. A symbol's interval is its order-0 mass plus any prediction weights."""

    def __init__(self, alphabet_size: int, num_lanes: int):
        if not 0 < alphabet_size <= MAX_ALPHABET:
            raise ValueError(f"A block must have 1 to {MAX_ALPHABET} different symbols")
        self._first = _ContextPredictor(alphabet_size, num_lanes)
        self._second = _ContextPredictor(ORDER2_SLOTS, num_lanes)
        self._order0_total = 16 << alphabet_size.bit_length()
        self._counts = np.ones(alphabet_size, np.int64)
        # Hit counts per confidence state: neither predictor, order 1 only, order 2 only, or both.
        self._outcomes = np.tile([6, 1, 1, 0], (NUM_CONFIDENCE_STATES, 1))
        self._recent_symbols = []
        self._recent_outcomes = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        order1, order2 = self._first, self._second
        order1.predict()
        order2.predict()
        confidences = (order1.confidence << CONFIDENCE_BITS) + order2.confidence
        self._situations = 2 * confidences + (order1.symbols == order2.symbols)
        self._weights = [
            _take(table, self._situations) for table in self._weight_tables
        ]

    def symbols_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions to symbols by subtracting the prediction weights before an order-0 lookup."""
        scale, order1_weight, order2_weight = self._weights
        order1 = self._first.symbols
        order2 = self._second.symbols
        order1_offset = (
            positions
            - scale * _take(self._starts, order1)
            - order2_weight * (order2 < order1)
        )
        order2_offset = positions - scale * _take(self._starts, order2)
        order2_offset -= order1_weight * (order1 <= order2)
        positions = positions - np.minimum(np.maximum(order1_offset, 0), order1_weight)
        positions -= np.minimum(np.maximum(order2_offset, 0), order2_weight)
        return _take(self._by_position, (positions / scale).astype(np.intp))

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return each symbol's interval start and size from before the update."""
        scale, order1_weight, order2_weight = self._weights
        order1, order2 = self._first, self._second
        indices = symbols.astype(np.intp)
        bigram_hashes = (order1.contexts * ORDER2_MULTIPLIER + indices) & (
            ORDER2_SLOTS - 1
        )
        order1_hits = order1.observe(symbols, indices)
        order2_hits = order2.observe(symbols, bigram_hashes)
        starts = scale * _take(self._starts, indices)
        starts += order1_weight * (order1.symbols < symbols)
        starts += order2_weight * (order2.symbols < symbols)
        sizes = scale * _take(self._sizes, indices)
        sizes += order1_weight * order1_hits
        sizes += order2_weight * order2_hits

        self._recent_symbols.append(indices)
        self._recent_outcomes.append(
            4 * self._situations + 2 * order2_hits + order1_hits
        )
        self._steps += 1
        if self._steps % STEPS_PER_REFRESH == 0 or self._steps.bit_count() == 1:
            self._refresh()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _refresh(self) -> None:
        """Update the order-0 table and the mixing weights from the buffered observations."""
        for totals, recent in (
            (self._counts, self._recent_symbols),
            (self._outcomes.reshape(-1), self._recent_outcomes),
        ):
            if recent:
                totals += np.bincount(np.concatenate(recent), minlength=len(totals))
                recent.clear()
        alphabet_size = len(self._counts)
        sizes = (
            1
            + self._counts * (self._order0_total - alphabet_size) // self._counts.sum()
        )
        self._starts, self._sizes = np.array([sizes.cumsum() - sizes, sizes], np.int32)
        self._by_position = np.repeat(
            np.arange(alphabet_size, dtype=np.int32), self._sizes
        )

        total_mass = 1 << PROBABILITY_BITS
        _, order1_hits, order2_hits, both_hits = self._outcomes.T
        free_mass = total_mass - self._order0_total
        trials = self._outcomes.sum(axis=1)
        weights = [
            order1_hits * free_mass // trials,
            (order2_hits + both_hits) * free_mass // trials,
        ]
        scales = (total_mass - sum(weights)) // len(self._by_position)
        self._weight_tables = list(np.array([scales, *weights], np.int32))


class _Encoder:
    def __init__(self, num_lanes: int, num_steps: int):
        self._low = np.zeros(num_lanes, np.uint64)
        self._range = ~self._low
        self._words = np.zeros(num_lanes * (num_steps + 2), np.uint32)
        self._origins = np.arange(num_lanes) * (num_steps + 2)
        self._cursors = self._origins.copy()

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        unit = self._range >> PROBABILITY_BITS
        low = self._low + unit * starts
        carry_indices = self._cursors[low < self._low]
        while len(carry_indices):
            carry_indices -= 1
            self._words[carry_indices] += 1
            carry_indices = carry_indices[self._words[carry_indices] == 0]
        self._low, self._range = low, unit * sizes
        self._emit(np.flatnonzero(self._range < 1 << WORD_BITS))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        lanes = np.arange(len(self._low))
        self._emit(lanes)
        self._emit(lanes)
        lane_sizes = self._cursors - self._origins
        words_by_lane = self._words.reshape(len(lanes), -1)
        return (
            words_by_lane[np.arange(words_by_lane.shape[1]) < lane_sizes[:, None]],
            lane_sizes,
        )

    def _emit(self, lanes: np.ndarray) -> None:
        low = _take(self._low, lanes)
        cursors = _take(self._cursors, lanes)
        self._words[cursors] = low >> WORD_BITS
        self._cursors[lanes] = cursors + 1
        self._low[lanes] = low << WORD_BITS
        self._range[lanes] <<= WORD_BITS


class _Decoder:
    def __init__(self, words: np.ndarray, lane_sizes: np.ndarray):
        self._words = words.astype(np.uint64)
        lane_offsets = lane_sizes.cumsum() - lane_sizes
        self._above_low = (
            self._words[lane_offsets] << WORD_BITS | self._words[lane_offsets + 1]
        )
        self._range = ~np.zeros(len(lane_offsets), np.uint64)
        self._cursors = lane_offsets + 2

    def positions(self) -> np.ndarray:
        """Return the position of each lane's code value in the current cumulative distribution."""
        return (self._above_low // (self._range >> PROBABILITY_BITS)).view(np.int64)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        unit = self._range >> PROBABILITY_BITS
        self._above_low -= unit * starts
        self._range = unit * sizes
        lanes = np.flatnonzero(self._range < 1 << WORD_BITS)
        cursors = _take(self._cursors, lanes)
        shifted = _take(self._above_low, lanes) << WORD_BITS
        self._above_low[lanes] = shifted | _take(self._words, cursors)
        self._cursors[lanes] = cursors + 1
        self._range[lanes] <<= WORD_BITS
