"""Lattice transition scores between consecutive pieces, for unigram and BPE models."""

from functools import cached_property

import numpy as np

from ledgerlight.llm.arrays import GOLDEN_GAMMA

NO_MERGE_RANK = np.iinfo(np.int32).max
CACHE_BITS = 20


class UnigramScorer:
    """Score each piece by its log probability, so the best path is the most likely segmentation."""

    def __init__(self, pieces: dict[str, int], scores: np.ndarray):
        self.usable, self.scores = list(pieces), scores

    def of(self, _prev_piece: np.ndarray, piece: np.ndarray) -> np.ndarray:
        return self.scores[piece]


class BpeScorer:
    """Express byte-pair encoding as a path search: valid transitions score zero, invalid ones negative infinity.

    BPE scores only rank the merges, so maximising their sum does not reproduce the BPE output. However,
    a sequence of pieces is the BPE output if and only if every adjacent pair, re-encoded in isolation
    from its characters, yields the same two pieces (Berglund and van der Merwe, 2023). Exactly one path
    is therefore valid. To validate a pair, the merges that build its two pieces are replayed side by
    side, checking that no merge across the boundary takes priority.
    """

    def __init__(self, pieces: dict[str, int], scores: np.ndarray):
        rank = np.unique(-scores, return_inverse=True)[1].tolist()
        self.size = len(scores)
        merges = {
            pieces[text[:split]] * self.size + pieces[text[split:]]: rank[piece]
            for text, piece in pieces.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        }
        self.pairs, self.pair_ranks = np.array(
            [*sorted(merges.items()), (self.size**2, NO_MERGE_RANK)]
        ).T.copy()

        # For each piece and merge step: the first symbol, the last symbol and the rank of the next merge.
        self.steps = np.full(
            (self.size, max(map(len, pieces)), 3), NO_MERGE_RANK, np.int32
        )
        self.steps[:, 0, :2] = np.arange(self.size)[:, None]
        self.usable = []
        rank_by_text = {text: rank[piece] for text, piece in pieces.items()}
        for text, piece in pieces.items():
            symbols, steps = list(text), []
            while len(symbols) > 1:
                best_rank, i = min(
                    (rank_by_text.get(symbols[i] + symbols[i + 1], NO_MERGE_RANK), i)
                    for i in range(len(symbols) - 1)
                )
                if best_rank == NO_MERGE_RANK:
                    break
                steps.append((pieces[symbols[0]], pieces[symbols[-1]], best_rank))
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            else:
                self.steps[piece, : len(text)] = [*steps, (piece, piece, NO_MERGE_RANK)]
                self.usable.append(text)

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of recent pairs, indexed by hash. The lowest bit stores whether the pair is valid."""
        return np.full(2**CACHE_BITS, -1)

    def of(self, prev_piece: np.ndarray, piece: np.ndarray) -> np.ndarray:
        pairs = prev_piece.astype(np.int64) * self.size + piece
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> (64 - CACHE_BITS)).view(
            np.int64
        )
        cached = self._memo.take(slots)
        misses = np.flatnonzero(cached >> 1 != pairs)
        if len(misses):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            new_entries = unique_pairs << 1 | self._stay_apart(
                *divmod(unique_pairs, self.size)
            )
            cached[misses] = self._memo[slots[misses]] = new_entries[inverse]
        return np.array([-np.inf, 0.0]).take(cached & 1)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        steps = self.steps.reshape(-1, 3)
        max_steps = self.steps.shape[1]
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = left * max_steps
        right = right * max_steps
        while len(active):
            (_, inner_left, left_rank), (inner_right, _, right_rank) = (
                steps[left].T,
                steps[right].T,
            )
            pair = inner_left.astype(np.int64) * self.size + inner_right
            pair_index = np.searchsorted(self.pairs, pair)
            boundary_rank = np.where(
                self.pairs[pair_index] == pair,
                self.pair_ranks[pair_index],
                NO_MERGE_RANK,
            )
            # When ranks tie, the leftmost merge is applied first.
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            advance_left = left_rank <= right_rank
            is_valid[active[is_merged]] = False
            still_active = ~is_merged & (
                np.minimum(left_rank, right_rank) < NO_MERGE_RANK
            )
            active = active[still_active]
            left = (left + advance_left)[still_active]
            right = (right + ~advance_left)[still_active]
        return is_valid
