"""Token ids of texts, encoding each distinct word of a batch once."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_OF_DOCUMENT = 0

# A space after any character that some definition of white space includes.
_SPACE_AFTER_SPACE = (
    r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] "
)

# Signs that are encoded apart from the letter or digit before them.
_SIGNS = ".,!"


def tokenizer_json(path: str = None) -> str:
    """The contents of a tokenizer file, by default the 50k byte-level one in
    TOKENIZER_DIR. Tasks get the contents, so executors need not have the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class BatchEncoder:
    """Encodes texts exactly as a byte-level tokenizer does on whole texts.

    Such a tokenizer never merges over a space that follows a non-space character,
    nor over a letter and a sign after it. So a text is the sequence of its words, each
    with the space before it, and only the distinct words of a batch are encoded,
    without a sign at their end. Texts with white space before a space are
    encoded whole.
    """

    def __init__(self, contents: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(contents)
        vocabulary = self._tokenizer.get_vocab()
        space = self._tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        self._starts_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._starts_word[[i for token, i in vocabulary.items() if token.startswith(space)]] = True

    @property
    def smallest_dtype(self) -> str:
        """Two bytes hold the ids of most vocabularies."""
        return "<u2" if len(self._starts_word) <= 1 << 16 else "<u4"

    def _ids(self, texts: list) -> list:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in found]

    def _word_ids(self, words: pa.Array):
        """Ids of distinct words that each start with their only space: all ids in one
        array, and each word's number of them."""
        signed = pc.match_substring_regex(words, rf"[\pL\pN][{_SIGNS}]$")
        stems = pc.if_else(signed, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        # Many words make one text; the ids that begin with a space tell them apart.
        n = len(stems.dictionary)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([*range(0, n, 200), n], pa.int32()), stems.dictionary), "")
        ids = np.concatenate([np.zeros(0, "<u4"), *(
            x for i in range(0, len(texts), 100) for x in self._ids(texts.slice(i, 100).to_pylist())
        )])
        starts = np.flatnonzero(self._starts_word[ids])
        stem, signed = stems.indices.to_numpy(), signed.to_numpy(zero_copy_only=False)
        sizes = np.diff(starts, append=len(ids))[stem] + signed
        ends = np.cumsum(sizes)
        ids = np.append(ids, np.uint32(0))[np.repeat(starts[stem] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        for sign in _SIGNS:
            ids[ends[pc.ends_with(words, sign).to_numpy(zero_copy_only=False) & signed] - 1] = self._ids([sign])[0]
        return ids, sizes

    def encode(self, texts: pa.Array, dtype: str = "<u4") -> list:
        """For each text (null: empty) its ids and the end-of-document id, as little-endian
        unsigned integers of `dtype`, by default of 32 bits."""
        end = np.array([END_OF_DOCUMENT], dtype=dtype).tobytes()
        texts = texts.fill_null("")
        # A space at the end has no word after it.
        whole = pc.or_(pc.match_substring_regex(texts, _SPACE_AFTER_SPACE), pc.ends_with(texts, " "))
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words, bounds = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
        first = np.zeros(len(words), dtype=bool)
        first[bounds[:-1]] = True
        first_ids = [x.astype(dtype).tobytes() for x in self._ids(words.filter(pa.array(first)).to_pylist())]
        # The first word of a text has no space before it; its ids are added apart.
        words = words.dictionary_encode()
        word, distinct = words.indices.to_numpy(), words.dictionary
        used = np.zeros(len(distinct), dtype=bool)
        used[word[~first]] = True
        sizes, starts = np.zeros((2, len(distinct)), dtype=np.int64)
        ids, sizes[used] = self._word_ids(pc.binary_join_element_wise("", distinct.filter(pa.array(used)), " "))
        starts[used], ids = np.cumsum(sizes[used]) - sizes[used], ids.astype(dtype)
        out = []
        for head, a, b in zip(first_ids, (bounds[:-1] + 1).tolist(), bounds[1:].tolist()):
            own = word[a:b]
            size = sizes[own]
            ends = np.cumsum(size)
            taken = ids[np.repeat(starts[own] - (ends - size), size) + np.arange(size.sum())]
            out.append(head + taken.tobytes() + end)
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            out[i] = self._ids([texts[i].as_py()])[0].astype(dtype).tobytes() + end
        return out
