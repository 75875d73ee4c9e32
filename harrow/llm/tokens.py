"""Token ids of texts, by a vocabulary file of the ``tokenizers`` library.

Both kinds of vocabulary used here (byte-level with the usual split pattern, and word-end
with lower-casing) never join characters across a space or line feed that follows a
non-space. A text may therefore be cut there, and each distinct piece is encoded once and
remembered; the ids of a text are those of its pieces in order. Words repeat so often
that this takes a fraction of the time of encoding every text anew.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Sequence
from functools import lru_cache

#: A piece ends before a space or line feed that follows a non-space, or at the text's end.
PIECE = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: Texts without this and without NUL are cut by plain string functions, with NUL as the mark of a cut.
UNUSUAL = re.compile(r"[ \n](?<=\s[ \n])")

#: Marks that are encoded apart from a letter before them: no vocabulary used here joins the two.
MARKS = ".,;:!?#$%&*"

#: Pieces remembered by one Python worker, about 250 bytes each; the memory starts anew when it is full.
REMEMBERED = 1_000_000


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file, from ``folder`` or else the one that ``TOKENIZER_DIR`` names.

    Jobs send it to the executors (a few MB), which then need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers; a special token written out in a text gets its own id."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {}
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = "".join(c for c in MARKS if c not in special)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The packed ids of each text; None counts as empty."""
        out = []
        for text in texts:
            pieces = self.pieces(text or "")
            # Looked up only now, as new pieces may have started the memory anew.
            out.append(b"".join(map(self.known.__getitem__, pieces)))
        return out

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, all of them known."""
        if "\0" in text or UNUSUAL.search(text):
            pieces = PIECE.findall(text)
        else:
            pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        new = set(pieces).difference(self.known)
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {}
                new = set(pieces)
            self.learn(new)
        return pieces

    def learn(self, new: set[str]) -> None:
        """Remember the ids of ``new``; what is left of them without the marks at their end is often known already."""
        known, parts, marked = self.known, set(), []
        for piece in new:
            word = piece.rstrip(self.marks)
            if word != piece and word[-1:].isalpha() and word[-1] < "\u0250":
                marks = piece[len(word) :]
                marked.append((piece, word, marks))
                parts.update((word, marks))
            else:
                parts.add(piece)
        names = list(parts.difference(known))
        for part, e in zip(names, self.tokenizer.encode_batch_fast(names, add_special_tokens=False)):
            known[part] = struct.pack(f"<{len(e.ids)}I", *e.ids)
        for piece, word, marks in marked:
            known[piece] = known[word] + known[marks]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per vocabulary and Python worker, so that later tasks find its pieces."""
    return Encoder(vocabulary)
