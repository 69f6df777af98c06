"""Aspect-based sentiment analysis of English and Japanese reviews, aggregated by facility type.

No predefined sentiment lexicon or topic list is used. A word is an opinion word if the rating distribution of
reviews containing it differs from the overall distribution. In a sentence with an opinion word, the phrases
between opinion words and stop words are the topics, so one review can be positive on staff and negative on price.
Negation inverts an opinion word's polarity, both when learning the lexicon and when applying it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    signum,
    size,
    split,
    struct,
    transform,
    when,
)

from placemart.functions.text import has_content
from placemart.models.features import SPACED_LETTER
from placemart.operators.marts import STARS, star_counts, star_rating
from placemart.operators.reports import with_facility_type
from placemart.session import materialize_as_table

# Words that are never treated as topics.
STOP_WORDS = """
    a about again all also an and any are as at be been but by can could did do does felt for found from had hardly has
    have he her here his honestly i if in is it its just me more my never no not nothing of on or our quite rather
    really she so some than that the their them then there these they this thought to too us very was we were what
    when which who will with would you your
    今回 前回 次回 今日 正直 本当 全体的 個人的 ない ありません
""".split()

# Opinion word thresholds: significance (chi-square, 4 degrees of freedom, p < 0.001) and effect size per occurrence.
MIN_CHI_SQUARE = 18.47
MIN_EFFECT = 0.3
# Mean rating thresholds for positive and negative polarity; opinion words in between are neutral.
PRAISE_FROM, COMPLAINT_UP_TO = 3.75, 2.5

_SENTENCE_END = r"[.!?\n。！？]+"
_STEM = r"[\p{IsHan}\p{IsKatakana}ー]++"
# A single kana other than a case particle may join two stems, as in 待ち時間, or end a subject, as in 予約の流れは.
_KANA = r"[\p{IsHiragana}&&[^はがをにへともでやな]]"
_JAPANESE_WORD = rf"{_STEM}(?:{_KANA}{_STEM})*+(?:{_KANA}(?=[はがを]))?"
# A hiragana-only word starts a phrase or follows a particle, and extends up to the copula.
_KANA_WORD = (
    r"(?<![\p{IsHan}\p{IsKatakana}ー\p{IsHiragana}&&[^はがも]])"
    r"\p{IsHiragana}{2,}?(?=です|でし|では|じゃ|だっ|だ?[ねよ]?(?!\p{IsHiragana}))"
)
_SPACED_WORD = rf"{SPACED_LETTER}++(?:['’-]{SPACED_LETTER}++)*+"
_TOKEN = rf"({_SPACED_WORD}|{_JAPANESE_WORD}|{_KANA_WORD})|[はがも]|\p{{IsHiragana}}++|\p{{P}}++"
_IS_KANA = r"\A\p{IsHiragana}"
# Normalize contractions and inflected Japanese adjectives; replace fillers and intensifiers with phrase delimiters.
_REWRITES = {
    "(?:ca|wo)?n['’]t\\b": " not",
    r"\b(?:this|next|last|every) time\b|とても|すごく|かなり|ちょっと|あまり|まったく": ",",
    "かった": "い",
    "く(?:ない|ありません)": "いではない",
}
# Negation patterns, matched against the tokens before and after a word.
_NEGATION_BEFORE = r"\b(?:hardly|never|no|not|nothing)(?: (?:a|all|at|be|been|really|so|that|the|too|very))*\z"
_NEGATION_AFTER = r"\A(?:[はがも](?:あり)?|(?![はがも])\p{IsHiragana}*?)(?:ない|ません)"


def extract_review_topics(reviews: DataFrame, facilities: DataFrame) -> DataFrame:
    """Extract topics per facility type, with mention counts and the most frequent opinion words.

    ``net_sentiment`` ranges from -1 (all complaints) to 1 (all praise). Negated words are prefixed with ``not``.
    """
    text = lower("review_text")
    for pattern, replacement in _REWRITES.items():
        text = regexp_replace(text, pattern, replacement)
    sentences = transform(split(text, _SENTENCE_END), _tokenize).alias("sentences")
    numbered = reviews.filter(has_content("review_text")).withColumn(
        "review_no", monotonically_increasing_id()
    )
    tokenized = materialize_as_table(
        numbered.select("review_no", "facility_id", "rating", sentences)
    )
    lexicon = materialize_as_table(learn_lexicon(tokenized))
    mentions = (
        _extract_topic_mentions(tokenized, lexicon)
        .groupBy("facility_id", "topic", "stance", "opinion")
        .count()
    )
    type_counts = (
        with_facility_type(mentions, facilities)
        .groupBy("facility_type", "topic", "stance", "opinion")
        .agg(F.sum("count").alias("count"))
    )
    return type_counts.groupBy("facility_type", "topic").agg(
        expr("sum(count) AS mention_count"),
        expr("sum(if(stance > 0, count, 0)) AS praise_count"),
        expr("sum(if(stance < 0, count, 0)) AS complaint_count"),
        expr("sum(stance * count) / sum(count) AS net_sentiment"),
        expr(
            "max_by(opinion, struct(count, opinion)) FILTER (WHERE stance > 0) AS usual_praise"
        ),
        expr(
            "max_by(opinion, struct(count, opinion)) FILTER (WHERE stance < 0) AS usual_complaint"
        ),
    )


def learn_lexicon(tokenized: DataFrame) -> DataFrame:
    """Return each ``word`` in ``sentences`` that is predictive of ``rating``, with a ``polarity`` of -1, 0 or 1."""
    rated = tokenized.filter(star_rating().isNotNull())
    rating_counts = rated.agg(star_counts()).first()[0]
    tokens = rated.select(
        "rating", inline(array_distinct(flatten("sentences")))
    ).filter("word IS NOT NULL")
    occurrences = tokens.withColumn(
        "rating", expr(f"if(negated, {STARS[0] + STARS[-1]} - rating, rating)")
    )
    word_stats = occurrences.groupBy("word").agg(
        star_counts().alias("seen"),
        F.count("*").alias("uses"),
        avg("rating").alias("stars"),
    )
    # Negation can produce a rating that no review has, so apply Laplace smoothing to avoid zero expected counts.
    priors = [
        (count + 1) / (sum(rating_counts) + len(STARS)) for count in rating_counts
    ]
    expected_counts = [col("uses") * prior for prior in priors]
    chi_square = sum(
        (col("seen")[index] - count) ** 2 / count
        for index, count in enumerate(expected_counts)
    )
    polarity = (
        when(col("stars") >= PRAISE_FROM, 1)
        .when(col("stars") <= COMPLAINT_UP_TO, -1)
        .otherwise(0)
    )
    opinion_words = word_stats.filter(
        chi_square >= MIN_CHI_SQUARE + col("uses") * MIN_EFFECT
    )
    return opinion_words.select("word", polarity.alias("polarity"))


def _tokenize(sentence: Column) -> Column:
    """Tokenize a sentence into structs of ``word`` (null for non-content tokens) and a ``negated`` flag."""

    def annotate_tokens(matches: Column) -> Column:
        def annotate_token(word: Column, index: Column) -> Column:
            before = concat_ws(
                " ", *(get(matches["tokens"], index - offset) for offset in (3, 2, 1))
            )
            after = concat_ws(
                "", *(get(matches["tokens"], index + offset) for offset in (1, 2))
            )
            is_content = ~word.isin("", *STOP_WORDS)
            is_negated = is_content & (
                before.rlike(_NEGATION_BEFORE) | after.rlike(_NEGATION_AFTER)
            )
            return struct(
                when(is_content, word).alias("word"), is_negated.alias("negated")
            )

        return transform(matches["words"], annotate_token)

    tokens, words = (
        regexp_extract_all(sentence, lit(_TOKEN), group) for group in (0, 1)
    )
    return transform(
        array(struct(tokens.alias("tokens"), words.alias("words"))), annotate_tokens
    )[0]


def _extract_topic_mentions(tokenized: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per ``topic`` in each sentence containing an opinion word, with a ``stance`` of -1, 0 or 1."""
    words = tokenized.select(
        "review_no", explode(array_distinct(flatten("sentences")["word"])).alias("word")
    )
    by_review = words.join(lexicon, "word").groupBy("review_no")
    polarities = by_review.agg(
        map_from_entries(collect_list(struct("word", "polarity"))).alias("polarities")
    )
    sentences = tokenized.join(polarities, "review_no").select(
        "facility_id", "polarities", explode("sentences").alias("tokens")
    )

    def get_polarity(token: Column) -> Column:
        return col("polarities")[token["word"]] * when(token["negated"], -1).otherwise(
            1
        )

    def get_topic_word(token: Column) -> Column:
        return when(
            get_polarity(token).isNull() & ~token["word"].rlike(_IS_KANA), token["word"]
        )

    token_polarities = array_compact(transform("tokens", get_polarity))
    stance = signum(aggregate(token_polarities, lit(0), lambda acc, x: acc + x)).cast(
        "int"
    )
    scored = sentences.filter(size(token_polarities) > 0).withColumn("stance", stance)
    opinion_token = get(
        F.filter("tokens", lambda token: get_polarity(token) == col("stance")), 0
    )
    opinion = concat(
        when(opinion_token["negated"], "not ").otherwise(""), opinion_token["word"]
    ).alias("opinion")
    phrases = regexp_extract_all(
        array_join(transform("tokens", get_topic_word), " ", ","),
        lit("[^, ]+(?: [^, ]+)*+"),
        0,
    )
    return scored.select(
        "facility_id",
        "stance",
        opinion,
        explode(array_distinct(phrases)).alias("topic"),
    )
