"""Words looked up one by one against plain encoding of whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from inquirydesk.llm.packing import WordTokenizer


def test_words_encode_as_whole_texts_do():
    """Made up: words, stops and white space of all sorts in random order."""
    r = random.Random(7)
    parts = ["word", "Été", "don't", "東京", "X2", "2²", "…", "'s", "A", ".", ",", "?!", "é", "́", "ΣΑΣ", "İx", "<|endoftext|>", "\x1c", "ß"]
    blanks = [" "] * 12 + ["\n"] * 4 + ["\n\n", "  ", "\t", "\xa0", "　", "\r\n", "\x85", ""]
    texts = ["".join(r.choice(parts[: r.choice([5, 12, 19])]) + r.choice(blanks) for _ in range(r.randint(0, 30))) for _ in range(5000)]
    texts += ["", " ", "\n\n", " a", "a ", ".", "a.", " .a. "]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    encode = WordTokenizer(path)
    for at in range(0, len(texts), 700):
        ids, sizes = encode(pa.array(texts[at : at + 700]))
        for text, found, whole in zip(texts[at:], np.split(ids, np.cumsum(sizes)), plain[at : at + 700]):
            assert found.tolist() == whole.ids, repr(text)
