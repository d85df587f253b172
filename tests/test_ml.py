from collections import Counter

REVIEWS = "id long, helpful_num int, helpful_den int, score int, text string"


def murmur3_32(data: bytes, seed: int) -> int:
    """Plain-Python MurmurHash3 x86 32-bit, as a signed 32-bit integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    def rotl(x: int, r: int) -> int:
        return ((x << r) | (x >> (32 - r))) & mask

    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[n:]
    for i in reversed(range(len(tail))):
        k = (k << 8) | tail[i]
    if tail:
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_index_is_murmur3_of_utf8(spark):
    from pyspark.ml.feature import HashingTF

    words = ["a", "ab", "abc", "abcd", "abcde", "good,", "héllo", "naïve", "日本語", "emoji\U0001F600", ""]
    df = spark.createDataFrame([(words,)], "words array<string>")
    vec = HashingTF(inputCol="words", outputCol="tf", numFeatures=1000).transform(df).first().tf
    expected = {}
    for w in words:
        idx = murmur3_32(w.encode("utf-8"), 42) % 1000
        expected[idx] = expected.get(idx, 0) + 1
    assert dict(zip(vec.indices.tolist(), vec.values.tolist())) == expected
