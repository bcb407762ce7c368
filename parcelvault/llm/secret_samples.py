"""Generate synthetic labelled tokens for training the secret scanner on an unlabelled corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import record
from parcelvault.llm.samples import sample_labelled_documents

# Words common in source code identifiers, so the model learns them as non-secret on any corpus.
_CODE_WORDS = """
abstract access account action adapter add address analysis android api application argument array
async attribute authentication background backup base batch bean binary block body boolean buffer
build button byte cache calendar callback channel check child class click client close code
collection column command common compare component config configuration connection constant
container content context controller convert copy count create current custom data database date
debug default delete dependency description development dialog directory dispatch display document
download dynamic edit element empty enable encode engine entity environment error event
example exception execute export expression extension factory field file filter find first format
framework from function generate get global graph group handler hash header height helper history
http identifier image implementation import index information initialize input insert install
instance integer interface internal invalid item iterator java javascript job json key label
language layout length library limit line link list listener load local location lock logger main
manager map maximum memory menu message method minimum model module name navigation network new
next node notification null number object offset open operation option order output package page
parameter parent parse path pattern permission platform plugin pointer policy pool position private
process product profile project property provider proxy public python query queue read record
reference register release remove render report repository request resource response result return
router runtime schedule schema search security select serialize server service session set settings
singleton size socket source split stack start state static status storage stream string style
support sync system table target task template test text thread time timeout transaction type
unique update upload user utility validate value variable version view widget width window with
worker wrapper write xml zone
"""

# Number of shuffled copies of the code words, which make up about 10% of a full sample.
_CODE_TEXT_COUNT = 40

_PLAIN_WORD_PATTERN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z]*+(?![A-Za-z0-9+/_=-])"
_MIN_DRAW, _MAX_DRAW = 20, 40
_SAMPLE_TASKS = 8


def generate_labelled_tokens(
    docs: DataFrame, max_examples: int = 300, max_bytes: int = 2**19
) -> DataFrame:
    """Generate ``token`` and ``is_secret`` rows from a sample of ``docs``.

    The sample is limited to ``max_examples`` documents and ``max_bytes`` of text. Negative examples
    join sampled words or code words using common identifier naming styles. Each is paired with a
    positive example: a random string in an alphabet typically used for keys.
    """
    dummy_labels = docs.select("doc_id", F.lit(0).alias("unlabelled"))
    sample = sample_labelled_documents(
        docs, dummy_labels, "unlabelled", max_examples, max_bytes
    )
    corpus_texts = sample.select(
        "example", F.regexp_extract_all("text", F.lit(_PLAIN_WORD_PATTERN), 0)
    )
    code_words = F.split(F.lit(" ".join(_CODE_WORDS.split())), " ")
    hashed_words = F.transform(
        code_words, lambda word: record(draw=F.xxhash64(word, "id"), word=word)
    )
    code_texts = docs.sparkSession.range(-_CODE_TEXT_COUNT, 0).select(
        "id", F.sort_array(hashed_words)["word"]
    )
    texts = corpus_texts.union(code_texts).toDF("example", "words")
    # The input is small but each text explodes into many tokens, so fix the partition count.
    texts = texts.repartition(_SAMPLE_TASKS, "example")

    trigrams = F.transform(
        "words", lambda _, i: F.array_join(F.slice("words", i + 1, 3), " ")
    )
    phrases = texts.select("example", F.posexplode(trigrams).alias("at", "phrase"))
    seeded = phrases.select(F.xxhash64("example", "at"), F.lower("phrase")).toDF(
        "seed", "phrase"
    )
    example_pair = F.array(
        record(
            token=_random_identifier(F.col("phrase"), F.col("seed")),
            is_secret=F.lit(False),
        ),
        record(token=_random_string(F.col("seed")), is_secret=F.lit(True)),
    )
    return seeded.select(F.inline(example_pair))


def _random_index(seed: Column, salt: int, num_choices: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(num_choices)).cast("int")


def _random_identifier(phrase: Column, seed: Column) -> Column:
    """Format a phrase with random casing and separator, sometimes adding a number or filler."""
    date = F.date_add(
        F.make_date(F.lit(1995), F.lit(1), F.lit(1)), _random_index(seed, 1, 15_000)
    )
    version = F.concat(F.lit("v"), _random_index(seed, 2, 10))
    filler = F.repeat(F.char(ord("a") + _random_index(seed, 2, 26)), 8)
    affixes = (
        col.cast("string")
        for col in (_random_index(seed, 2, 100), version, F.year(date), date, filler)
    )
    affix = F.get(F.array(*affixes), _random_index(seed, 3, 16))
    prefix = F.when(_random_index(seed, 4, 3) == 0, affix)
    words = F.concat_ws(" ", prefix, phrase, F.when(prefix.isNull(), affix))
    cased = F.array(words, words, F.initcap(words), F.upper(words))[
        _random_index(seed, 5, 4)
    ]
    return F.replace(
        cased, F.lit(" "), F.lit(["", "", "_", "-", "/"])[_random_index(seed, 6, 5)]
    )


def _random_string(seed: Column) -> Column:
    digest = F.sha2(seed.cast("string"), 384)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    encodings = F.array(
        digest, F.upper(digest), base64, url_safe, base62, F.upper(base62)
    )
    length = _MIN_DRAW + _random_index(seed, 7, _MAX_DRAW - _MIN_DRAW + 1)
    return F.left(encodings[_random_index(seed, 8, 6)], length)
