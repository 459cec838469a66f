"""Viterbi tokenization: match all vocabulary pieces, sort the edges by position, relax them, and backtrack."""

from functools import cache

import numpy as np

from ledgerlight.llm.arrays import run_start_mask, lengths_to_offsets
from ledgerlight.llm.pieces.gains import BpeScorer, UnigramScorer
from ledgerlight.llm.pieces.suffix_array import SuffixArray
from ledgerlight.llm.texts import to_code_points

# Number of characters indexed per chunk. Bounds the memory used by edges.
CHUNK_CHARACTERS = 2**17
# Beyond this many characters without a break, too few segments remain for vectorization to pay off.
PARALLEL_DEPTH = 64
PIECE_BITS, LENGTH_BITS = 24, 10


class Lattice:
    """Segmentation lattice over a model's pieces. Out-of-vocabulary characters map to the ``unknown`` piece."""

    def __init__(
        self, vocab: dict[str, int], scorer: BpeScorer | UnigramScorer, unknown_id: int
    ):
        self.gains, self.unknown = scorer, unknown_id
        usable = sorted(scorer.usable)
        points, offsets = to_code_points(usable)
        self.ids = np.array([vocab[piece] for piece in usable])
        self.lengths = np.diff(offsets)
        self.patterns = np.zeros((len(usable), self.lengths.max()), np.int32)
        self.patterns[np.arange(self.patterns.shape[1]) < self.lengths[:, None]] = (
            points
        )
        self.length_of_piece = np.ones(max(self.ids.max(), unknown_id) + 1, np.int64)
        self.length_of_piece[self.ids] = self.lengths

    def best_path(
        self, points: np.ndarray, slab: int = CHUNK_CHARACTERS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids of the best segmentation and the index of each piece's last character.

        A break is a position that no edge crosses. Every path passes through it, so the segments between
        breaks are independent and are processed in parallel, one character at a time.
        ``slab`` is the chunk size in characters.
        """
        paths = _ViterbiPaths(len(points), self.gains, self.unknown)
        for begin in range(0, len(points), slab):
            end = min(begin + slab, len(points))
            last_idx, lengths, pieces, paths.follows_break[begin:end] = self._edges(
                points, begin, end
            )
            paths.relax(begin, end, last_idx, lengths, pieces)

        is_piece_end = np.zeros(len(points), bool)
        last_idx = np.flatnonzero(paths.follows_break[1:])
        while len(last_idx):
            is_piece_end[last_idx] = True
            last_idx = last_idx - self.length_of_piece[paths.piece[last_idx]]
            last_idx = last_idx[~paths.follows_break[last_idx + 1]]
        last_idx = np.flatnonzero(is_piece_end)
        return paths.piece[last_idx], last_idx

    def _edges(
        self, points: np.ndarray, begin: int, end: int
    ) -> tuple[np.ndarray, ...]:
        """Return the edges that end in the chunk, with chunk-relative positions, and the chunk's break mask."""
        max_length = self.patterns.shape[1]
        margin = min(begin, max_length)
        window = points[begin - margin : end + max_length]
        starts, pattern_idx = SuffixArray(window, max_length).occurrences(
            self.patterns, self.lengths
        )
        lengths = self.lengths[pattern_idx]
        longest_match = np.zeros(len(window), np.int64)
        np.maximum.at(longest_match, starts, lengths)
        positions = np.arange(len(window))
        follows_break = (
            np.append(0, np.maximum.accumulate(positions + longest_match)[:-1])
            <= positions
        )

        is_piece = np.zeros(len(window), bool)
        is_piece[starts[lengths == 1]] = True
        unknown_idx = np.flatnonzero(~is_piece)
        last_idx = np.append(starts + lengths - 1, unknown_idx) - margin
        lengths = np.append(lengths, np.ones_like(unknown_idx))
        pieces = np.append(
            self.ids[pattern_idx], np.full_like(unknown_idx, self.unknown)
        )
        in_chunk = (last_idx >= 0) & (last_idx < end - begin)
        return (
            last_idx[in_chunk],
            lengths[in_chunk],
            pieces[in_chunk],
            follows_break[margin:][: end - begin],
        )


class _ViterbiPaths:
    """Score (``gain``) and last ``piece`` of the best path ending at each character. Index -1 is the empty path."""

    def __init__(self, size: int, scorer: BpeScorer | UnigramScorer, unknown_id: int):
        self.gains = scorer
        self.gain = np.zeros(size + 1)
        self.piece = np.full(size + 1, unknown_id, np.int32)
        self.follows_break = np.ones(size + 1, bool)

    def relax(
        self,
        begin: int,
        end: int,
        last_idx: np.ndarray,
        lengths: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Relax edges in order of position within their segment, then length. Ties go to the later edge."""
        positions = np.arange(end - begin)
        depths = positions - np.maximum.accumulate(
            positions * self.follows_break[begin:end]
        )
        depths = np.minimum(depths, PARALLEL_DEPTH).astype(np.uint8)
        depth_order = np.argsort(depths, kind="stable")
        ranks = np.empty_like(positions)
        ranks[depth_order] = positions

        edges = np.sort(
            (ranks[last_idx] << LENGTH_BITS | lengths) << PIECE_BITS | pieces
        )
        pieces = edges & (2**PIECE_BITS - 1)
        last_idx = begin + depth_order[edges >> (LENGTH_BITS + PIECE_BITS)]
        prev_idx = last_idx - (edges >> PIECE_BITS & (2**LENGTH_BITS - 1))
        prev_idx[self.follows_break[prev_idx + 1]] = -1

        edge_offsets = np.append(np.flatnonzero(run_start_mask(last_idx)), len(edges))
        depth_offsets = lengths_to_offsets(
            np.bincount(depths, minlength=PARALLEL_DEPTH)
        )
        for depth in range(min(depths.max() + 1, PARALLEL_DEPTH)):
            offsets = edge_offsets[depth_offsets[depth] : depth_offsets[depth + 1] + 1]
            at_depth = slice(offsets[0], offsets[-1])
            self._relax_together(
                prev_idx[at_depth],
                last_idx[at_depth],
                pieces[at_depth],
                offsets - offsets[0],
            )
        remaining = slice(edge_offsets[depth_offsets[PARALLEL_DEPTH]], None)
        self._relax_in_turn(prev_idx[remaining], last_idx[remaining], pieces[remaining])

    def _relax_together(
        self,
        prev_idx: np.ndarray,
        last_idx: np.ndarray,
        pieces: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        scores = self.gain[prev_idx] + self.gains.of(self.piece[prev_idx], pieces)
        is_best = scores == np.repeat(
            np.maximum.reduceat(scores, offsets[:-1]), np.diff(offsets)
        )
        best_edges = np.maximum.accumulate(np.arange(len(scores)) * is_best)[
            offsets[1:] - 1
        ]
        self.gain[last_idx[best_edges]], self.piece[last_idx[best_edges]] = (
            scores[best_edges],
            pieces[best_edges],
        )

    def _relax_in_turn(
        self, prev_idx: np.ndarray, last_idx: np.ndarray, pieces: np.ndarray
    ) -> None:
        score_edge = cache(
            lambda prev_piece, piece: float(
                self.gains.of(np.array([prev_piece]), np.array([piece]))[0]
            )
        )
        self.gain[last_idx] = -np.inf
        best_score = memoryview(self.gain)
        last_piece = memoryview(self.piece)
        for prev, last, piece in zip(*map(memoryview, (prev_idx, last_idx, pieces))):
            score = best_score[prev] + score_edge(last_piece[prev], piece)
            if score >= best_score[last]:
                best_score[last], last_piece[last] = score, piece
