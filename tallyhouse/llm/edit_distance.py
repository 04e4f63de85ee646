"""Bounded Levenshtein distance check using a banded bit-parallel algorithm (Hyyrö, 2003)."""

from __future__ import annotations

from os.path import commonprefix


def is_within_edit_distance(source: str, target: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Such an alignment must stay within the ``2 * max_edits + 1`` central diagonals of the distance
    matrix. Bit vectors encode each column's deltas in that band, which moves down a row per column.
    """
    length_diff = len(source) - len(target)
    distance = abs(length_diff)
    if distance > max_edits:
        return False
    for _ in range(2):
        prefix_length = len(commonprefix([source, target]))
        source = source[prefix_length:][::-1]
        target = target[prefix_length:][::-1]

    band_mask = (1 << 2 * max_edits + 1) - 1
    bottom_row_bit = 1 << 2 * max_edits
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each character to a bitmask of its rows in the band and the column of its last update.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(target)):
        if column + max_edits < len(source):
            mask, last_column = char_masks.get(source[column + max_edits], (0, column))
            char_masks[source[column + max_edits]] = (
                mask >> column - last_column | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        mask, last_column = char_masks.get(target[column], (0, column))
        match_mask = mask >> column - last_column
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
        distance += 1 - (diag_zero >> max_edits + length_diff & 1)
        if distance > max_edits:
            return False
    return True
