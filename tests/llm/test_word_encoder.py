import os
import random

from tokenizers import Tokenizer

from threadscope.llm.packing import WordEncoder

# Made up for the test: mixed scripts, capitals that change length, accents written apart, other spaces.
TEXTS = ["ΟΔΟΣ Σ's café İstanbul ǅ 12ab _a b_ 'S ﬁne café ́a é,", "", "   ", "Ab's\x00c \x85 q\xa0r s",
         "漢字 ab漢 ５ ①a ªb", "one\ttwo\n\nTwo, (two) two... TWO", "́", "x" * 300, "plain words only"]


def test_ids_equal_those_of_the_whole_text():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), limit=5)
    whole = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS]
    for texts, ids in ((TEXTS, whole), (TEXTS[::-1], whole[::-1])):
        assert [list(memoryview(data).cast("I")) for data in encoder.encode(texts)] == ids
    assert [list(memoryview(data).cast("I")) for text in TEXTS for data in encoder.encode([text])] == whole


def test_random_unicode_words_get_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rnd = random.Random(8)
    letters = [chr(c) for c in range(33, 0x30000) if not 0xD800 <= c < 0xE000 and chr(c).isprintable()]
    common = "abcXYZ.,'»!-019İıßΣσςǅŉéÉ"
    texts = [" ".join("".join(rnd.choices(common, k=rnd.randint(0, 5)) + rnd.choices(letters, k=rnd.randint(0, 2)) + rnd.choices(common, k=rnd.randint(0, 3)))
                      for _ in range(8)) for _ in range(3000)] + ["TARİHİ. TARİHİ»"]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, ids, e in zip(texts, WordEncoder(path).encode(texts), whole) if list(memoryview(ids).cast("I")) != e.ids]
    assert wrong == []
