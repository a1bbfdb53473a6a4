"""Small test corpora. All words, languages and noise are synthetic."""

import random
from itertools import combinations

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "sk ø rn vik dal str øy heim tor el".split(),
    "south": "ma li ño za ro que ta bel ci el".split(),
    "east": "жи ко ва ст ро ни ла ме ду el".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\n", "12 345", "one", "ünï 文字 🙂", "a" * 700]


def prose(seed, words=80, lang="north"):
    """Generate text from random words of one to four syllables, with "the" as every fifth word."""
    rng = random.Random(f"{seed} {lang}")
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        "the" if index % 5 == 2 else word for index, word in enumerate(random_words)
    )


def perturb_text(text, seed, num_changes=1):
    """Return ``text`` with ``num_changes`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_changes):
        words[index] = f"change{seed}x{index}"
    return " ".join(words)


def documents(spark, texts, ids=None, langs=None, partitions=3):
    """Create a documents DataFrame, with sequential ids from 0 unless ``ids`` is given."""
    columns = [
        list(range(len(texts)) if ids is None else ids),
        texts,
        langs or [None] * len(texts),
        ["test"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    return spark.createDataFrame(pa.table(columns, schema=DOCUMENT_SCHEMA)).repartition(
        partitions
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def brute_force_clusters(sets, threshold):
    """Cluster sets by all-pairs Jaccard similarity and return (index, cluster id, degree) rows."""
    cluster_ids, degrees = list(range(len(sets))), [0] * len(sets)
    for left, right in combinations(range(len(sets)), 2):
        intersection_size = len(sets[left] & sets[right])
        if (
            intersection_size
            and intersection_size / len(sets[left] | sets[right]) >= threshold
        ):
            degrees[left] += 1
            degrees[right] += 1
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(sets)), cluster_ids, degrees))
