"""Tokenizer ids of whole texts, encoding each distinct word once.

No token crosses the border in front of white space, so the ids of a text are
the ids of its words in a row. A worker remembers the ids of words it has seen
and encodes the new words of a batch in one call of the library.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vitrina.llm.words import Words, number_words

# Words remembered by one worker, about 250 bytes each; beyond it, it starts anew.
MAX_WORDS = 600_000
# New words joined for one call of the library, which needs about 1 kB for each.
WORDS_AT_ONCE = 20_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts with one tokenizer file, as the library does by default.

    Made for byte-level BPE files of two kinds: those whose tokens carry the
    space before a word, and those that drop white space.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_space = bool(len(self._whole(" ")))
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        self.border_id, self.border = max((i, t.content) for i, t in added.items())
        # Which tokens open a word of letters or, where white space is dropped, close it.
        self.edge = np.zeros(max(self.tokenizer.get_vocab(True).values()) + 1, bool)
        mark = self.tokenizer.id_to_token(int(self._whole(" ")[0])) if self.keeps_space else self.tokenizer.model.end_of_word_suffix
        for token, i in self.tokenizer.get_vocab(True).items():
            self.edge[i] = token.startswith(mark) if self.keeps_space else token.endswith(mark)
        # None for a word that shows white space beside white space, which is split as a whole.
        self.known: dict[str, bytes | None] = {}

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _split(self, texts: pa.Array) -> Words:
        """Words in order, each with the space before it if tokens keep it."""
        if not self.keeps_space:
            return number_words(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "))
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n\0")
        return number_words(pc.split_pattern(marked, "\0"))

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of new words."""
        known, lead = self.known, int(self.keeps_space)
        letters, plain, signed = set(), [w for w in (",", ".") if w not in known], []
        for word in new:
            if word[:lead] != " "[:lead]:
                plain.append(word)
            elif word[lead:].isalpha():
                letters.add(word)
            elif word[-1:] in (",", ".") and word[lead:-1].isalpha():
                signed.append(word)  # a sign after a letter is a token of its own
                if word[:-1] not in known:
                    letters.add(word[:-1])
            else:
                plain.append(word)
        letters, checked = list(letters), plain
        plain = []
        for word in checked:
            if self.keeps_space and word != "\n" and word.split() != [word[word[:1] == " " :]]:
                known[word] = None
            elif "<" in word and any(s in word for s in self.special):
                known[word] = self._whole(word).tobytes()
            else:
                plain.append(word)
        for start in range(0, len(letters), WORDS_AT_ONCE):
            words = letters[start : start + WORDS_AT_ONCE]
            ids = self._joined(words, "" if self.keeps_space else " ")
            edges = np.flatnonzero(self.edge[ids])
            cuts = [*edges.tolist(), len(ids)] if self.keeps_space else [0, *(edges + 1).tolist()]
            if len(cuts) == len(words) + 1:
                self._remember(words, ids, cuts[:-1], cuts[1:])
            else:  # lower case splits some letters, such as a capital I with a dot
                plain += words
        for start in range(0, len(plain), WORDS_AT_ONCE):
            words = plain[start : start + WORDS_AT_ONCE]
            ids = self._joined(words, self.border)
            borders = np.flatnonzero(ids == self.border_id)
            self._remember(words, ids, [0, *(borders + 1).tolist()], [*borders.tolist(), len(ids)])
        for word in signed:
            known[word] = known[word[:-1]] + known[word[-1]]

    def _joined(self, words: list[str], between: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([between.join(words)], add_special_tokens=False)[0].ids, "<u4")

    def _remember(self, words: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        packed = ids.tobytes()
        for word, a, b in zip(words, starts, ends, strict=True):
            self.known[word] = packed[4 * a : 4 * b]

    def _words(self, texts: pa.Array) -> tuple[Words, list[bytes], np.ndarray]:
        """The texts' words, the ids of each distinct one, and which texts need the whole encoder."""
        words = self._split(texts)
        new = [w for w in words.distinct if w not in self.known]
        if len(self.known) + len(new) > MAX_WORDS:
            self.known.clear()
            new = words.distinct
        if new:
            self._learn(new)
        packed = list(map(self.known.__getitem__, words.distinct))
        whole = np.zeros(len(texts), bool)
        if self.keeps_space:
            uneven = np.fromiter((p is None for p in packed), bool, len(packed))
            whole = words.totals(uneven[words.codes]) > 0
            whole |= pc.match_substring(texts, "\0").to_numpy(zero_copy_only=False)
            packed = [p or b"" for p in packed]
        return words, packed, whole

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        words, packed, whole = self._words(texts)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        flat = np.frombuffer(b"".join(packed), "<u4")
        starts = np.cumsum(sizes) - sizes
        each = sizes[words.codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        places = np.repeat(starts[words.codes] - ends[:-1], each)
        places += np.arange(len(places))
        found, at = flat[places], ends[words.bounds]
        return [self._whole(texts[i].as_py()) if whole[i] else found[at[i] : at[i + 1]] for i in range(len(texts))]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        words, packed, whole = self._words(texts)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        found = words.totals(sizes[words.codes])
        for i in np.flatnonzero(whole):
            found[i] = len(self._whole(texts[int(i)].as_py()))
        return found


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a file, kept for the life of the worker."""
    return TextEncoder(path)
