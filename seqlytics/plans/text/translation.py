"""Phrase-based translation of Chinese product titles into English, trained on parallel titles.

Titles are lists of names rather than sentences, and word order is preserved in translation. Each English word is
therefore aligned to the Chinese character n-gram with the highest Dice coefficient, and a title is translated by
segmenting it into those n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_ordered
from seqlytics.functions.numeric import or_zero, ratio_or_zero
from seqlytics.operators.ranking import first_per_group
from seqlytics.operators.sampling import stratified_split
from seqlytics.operators.segmentation import segment_runs, extract_substrings
from seqlytics.plans.text.titles import build_title_pairs
from seqlytics.plans.web.products import parse_products
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize, materialize_all

MAX_PHRASE_LENGTH = 4
ALIGNMENT_WINDOW = 24
MIN_DICE = 0.3


def _words(text_col: str) -> Column:
    return F.array_remove(F.split(text_col, " "), "")


def learn_phrases(
    pairs: DataFrame,
    max_phrase_length: int = MAX_PHRASE_LENGTH,
    reach: int = ALIGNMENT_WINDOW,
) -> DataFrame:
    """Learn a phrase table from materialized title pairs.

    Returns the Chinese n-gram as ``word``, its ``english`` translation, a ``score``, and ``most_words``, the word count
    of the longest target title.

    Source positions are scaled to the target length. An English word co-occurs with every n-gram of up to
    ``max_phrase_length`` characters within ``reach`` words of it. Ties on the Dice coefficient go to the n-gram closest
    to two characters, the length of most Chinese words, and then to the smallest mean position offset.
    """
    with_word_count = pairs.withColumn("words", F.size(_words("target_text")))
    sources = with_word_count.selectExpr(
        "url", "words", "length(source_text) AS size", "source_text AS piece"
    )
    targets = with_word_count.select("url", F.posexplode(_words("target_text")))
    chinese, english = materialize_all(
        extract_substrings(sources, max_phrase_length, 1).selectExpr(
            "url", "word", "words", "(start + length / 2) / size * words AS at"
        ),
        targets.selectExpr("url", "col AS english", "pos + 0.5D AS english_at"),
    )
    bucket = F.floor(F.col("english_at") / reach)
    distance = F.abs(F.col("at") - F.col("english_at"))
    candidates = chinese.withColumn("stretch", F.floor(F.col("at") / reach)).join(
        english.withColumn("stretch", F.explode(F.sequence(bucket - 1, bucket + 1))),
        ["url", "stretch"],
    )
    title_count = F.count_distinct("url")
    mean_offset = F.round(F.avg(distance / F.col("words")), 6).alias("shift")
    scored = (
        candidates.filter(distance <= reach)
        .groupBy("word", "english")
        .agg(title_count.alias("with_both"), mean_offset)
        .join(chinese.groupBy("word").agg(title_count.alias("with_word")), "word")
        .join(
            english.groupBy("english").agg(title_count.alias("with_english")), "english"
        )
        .withColumn("dice", F.expr("2 * with_both / (with_word + with_english + 1)"))
        .filter(F.col("dice") >= MIN_DICE)
    )
    best_per_english = first_per_group(
        scored,
        ["english"],
        [F.desc("dice"), F.abs(F.length("word") - 2), "shift", "word"],
    )
    alignments = first_per_group(
        best_per_english, ["word"], [F.desc("dice"), "shift", "english"]
    )
    max_words = F.lit(
        pairs.agg(F.max(F.size(_words("target_text")))).first()[0] or 0
    ).alias("most_words")
    return alignments.select(
        "word", "english", F.expr("dice * length(word) AS score"), max_words
    )


@dataclass(frozen=True)
class PhraseTranslator:
    """Translate with a persisted ``learn_phrases`` result, such as ``phrases`` from ``title_translation_model``."""

    phrases: DataFrame

    def translate(self, titles: DataFrame) -> DataFrame:
        """Add the ``translation`` of each ``source_text``. Unknown characters are skipped."""
        max_words = self.phrases.agg(F.max("most_words")).first()[0] or 0
        segmented = segment_runs(
            titles.select(F.col("source_text").alias("piece")).distinct(), self.phrases
        )
        tokens = segmented.select(
            F.col("piece").alias("source_text"),
            F.posexplode("cut").alias("place", "word"),
        )
        english_text = F.array_join(
            F.slice(collect_ordered("english", "place"), 1, max_words), " "
        )
        translations = (
            tokens.join(self.phrases, "word")
            .groupBy("source_text")
            .agg(english_text.alias("translation"))
        )
        translated = titles.join(translations, "source_text", "left").fillna(
            "", "translation"
        )
        return translated.select(*titles.columns, "translation")


def add_ngram_matches(translated: DataFrame) -> DataFrame:
    """Add ``matched_words`` and ``matched_pairs``: counts of unigrams and bigrams shared by translation and target."""
    texts = translated.unpivot("url", ["translation", "target_text"], "side", "text")
    texts = texts.withColumn("words", _words("text"))
    ngrams = texts.select(
        "url", "side", F.posexplode("words").alias("place", "word"), "words"
    ).select(
        "url",
        "side",
        F.posexplode(
            F.array(
                "word", F.concat("word", F.lit(" "), F.get("words", F.col("place") + 1))
            )
        ),
    )
    clipped_count = F.least(
        F.count_if(F.col("side") == "translation"),
        F.count_if(F.col("side") == "target_text"),
    )
    shared_counts = (
        ngrams.dropna().groupBy("url", "pos", "col").agg(clipped_count.alias("shared"))
    )
    match_cols = ("matched_words", "matched_pairs")
    matches = (
        shared_counts.groupBy("url")
        .pivot("pos", [0, 1])
        .sum("shared")
        .toDF("url", *match_cols)
    )
    return translated.join(matches, "url", "left").withColumns(
        {name: or_zero(name).cast("int") for name in match_cols}
    )


def compute_overlap_scores(matched: DataFrame) -> DataFrame:
    """Aggregate the output of ``add_ngram_matches`` into one row of unigram and bigram overlap (F1) scores."""

    def overlap_score(match_col: str, length_offset: int) -> Column:
        ngram_counts = (
            F.greatest(F.size(_words(text_col)) - length_offset, F.lit(0))
            for text_col in ("translation", "target_text")
        )
        return ratio_or_zero(2 * F.sum(match_col), F.sum(sum(ngram_counts)))

    return matched.agg(
        overlap_score("matched_words", 0), overlap_score("matched_pairs", 1)
    ).toDF("word_overlap", "pair_overlap")


def title_translation_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_phrase_length: int = MAX_PHRASE_LENGTH,
    reach: int = ALIGNMENT_WINDOW,
    seed: int = 0,
) -> DataFrame:
    """Train on 80% of the product titles, translate all of them, and write the model and its validation scores."""
    store = Outputs(spark, out_dir)
    products = parse_products(read_table(spark, data_dir, "crawled_pages"))
    pairs = materialize(
        build_title_pairs(products).select("url", "source_text", "target_text")
    )
    pairs = materialize(
        stratified_split(pairs, "url", [], {"validation": 0.2}, seed).select(
            *pairs.columns, "split"
        )
    )
    translator = PhraseTranslator(
        store.table(
            "phrases",
            learn_phrases(pairs.filter("split = 'train'"), max_phrase_length, reach),
        )
    )
    translated = materialize(
        add_ngram_matches(materialize(translator.translate(pairs)))
    )
    store.csv(
        "validation_scores",
        compute_overlap_scores(translated.filter("split = 'validation'")),
    )
    return translated.drop("matched_pairs")
