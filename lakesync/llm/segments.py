"""Token counts of texts from a tokenizer file, one segment at a time.

Byte-level and word BPE tokenizers never join characters across a space that is followed by
a visible character: such a space always starts the next token (or is dropped). Texts are
therefore cut there, every different segment is encoded once in a batch, and repeated
segments are looked up. The tokens are those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

# Characters of text taken up at once; longer texts are cut at a safe space.
BLOCK_CHARS = 1 << 20
# Segments a worker remembers between batches (about 100 MB); further ones are encoded again.
REMEMBERED = 500_000


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Maps texts to lists of per-segment results of ``measure``, a function of a segment's token ids."""

    def __init__(self, path: str, measure: Callable, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._measure = measure
        self._known: dict = {}
        self._remembered = remembered
        # A special string ("<|...|>") takes the text before it as a unit: no cut there.
        added = self._tokenizer.get_added_tokens_decoder().values()
        first = "".join(sorted({re.escape(token.content[0]) for token in added}))
        self._cut = re.compile(rf" (?=[^\s{first}])")
        self._other_space = re.compile(rf" (?:[\s{first}]|$)")

    def _encode(self, texts: list[str]) -> list:
        return [self._measure(e.ids)
                for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _blocks(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > BLOCK_CHARS:
            cut = self._cut.search(text, start + BLOCK_CHARS)
            if not cut:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:] if start else text

    def _segments(self, block: str) -> list[str]:
        if self._other_space.search(block):
            return self._cut.split(block)
        return block.split(" ")

    def _results(self, blocks: list[str]) -> list[list]:
        # A block that starts with the space it was cut at keeps it in its first segment.
        split = [[" " + s[1], *s[2:]] if len(s := self._segments(b)) > 1 and not s[0] else s
                 for b in blocks]
        heads = self._encode([s[0] for s in split])
        known, new = self._known, set()
        for segments in split:
            new.update(segments[1:])
        new = list(new.difference(known))
        known.update(zip(new, self._encode([" " + s for s in new])))
        out = []
        for head, segments in zip(heads, split):
            out.append([head, *map(known.__getitem__, segments[1:])])
        if len(known) > self._remembered:
            for segment in new:
                del known[segment]
        return out

    def __call__(self, texts: Sequence[str]) -> Iterator[list]:
        """One list of segment results for each text, in order."""
        group: list[tuple[str, bool]] = []
        size, pending = 0, []

        def flush() -> Iterator[list]:
            for (_, last), found in zip(group, self._results([b for b, _ in group])):
                pending.extend(found)
                if last:
                    yield list(pending)
                    pending.clear()

        for text in texts:
            blocks = list(self._blocks(text))
            for i, block in enumerate(blocks):
                group.append((block, i == len(blocks) - 1))
                size += len(block)
                if size >= BLOCK_CHARS:
                    yield from flush()
                    group, size = [], 0
        if group:
            yield from flush()


@lru_cache(maxsize=2)
def count_encoder(path: str) -> SegmentEncoder:
    """Encoder whose results are numbers of tokens; kept by each Python worker."""
    return SegmentEncoder(path, len)
