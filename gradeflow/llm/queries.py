"""The corpus operators applied to whole tables: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``documents``, ``benchmark``, ``pages``, ``labels``, ``embeddings`` and ``conversations`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.decontaminate import contamination_report
from gradeflow.llm.hosts import domain_of, host_of, suffix_of
from gradeflow.llm.html_text import extract_main_text
from gradeflow.llm.language import fit_triples, identify_languages
from gradeflow.llm.line_dedup import delete_repeated_lines
from gradeflow.llm.packing import pack_documents
from gradeflow.llm.set_join import jaccard_groups
from gradeflow.llm.surrogates import replace_personal_data
from gradeflow.llm.token_files import read_token_files, write_token_files
from gradeflow.llm.url_filter import judge_urls
from gradeflow.llm.vector_search import most_similar
from gradeflow.session import work_dir

#: Ends every document in token files.
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_evidence(docs: DataFrame) -> DataFrame:
    """Language evidence of documents: their text, the language they came labelled with, and their source."""
    nothing = F.lit(None).cast("string")
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("declared"), nothing.alias("suffix"), nothing.alias("domain"), F.col("source").cast("string").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Language evidence of web pages: text without markup, the html element's lang, and the levels of the host."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    declared = F.nullif(F.lower(F.regexp_extract("html", r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1)), F.lit(""))
    host = host_of(F.col("url"))
    return pages.select("page_id", text.alias("text"), declared.alias("declared"), suffix_of(host).alias("suffix"), domain_of(host).alias("domain"), host.alias("host"))


def identify_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every web page; doc_id is null for pages, page_id for documents."""
    docs = table(spark, data_dir, "documents")
    model = fit_triples(docs.select(F.col("doc_id").alias("id"), "lang", "text"))
    rows = document_evidence(docs).unionByName(page_evidence(table(spark, data_dir, "pages")), allowMissingColumns=True)
    return identify_languages(rows, model)


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents copy passages of the benchmark, and how much of them."""
    return contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def delete_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier one has already."""
    return delete_repeated_lines(table(spark, data_dir, "documents")).select("doc_id", "text", "lines_deleted")


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return jaccard_groups(table(spark, data_dir, "documents"))


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the training sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by url rules and host reputation.

    A page's url ends in the number of the document made from it; that document's labels are its outcome.
    """
    labels = table(spark, data_dir, "labels").select("doc_id", F.greatest(1 - F.col("quality"), F.col("toxic")).cast("long").alias("bad"))
    number = F.expr("try_cast(regexp_extract(url, '/([0-9]+)(?:[.][a-z]+)?/?(?:[?#]|$)', 1) AS long)")
    pages = table(spark, data_dir, "pages").select("page_id", "url", number.alias("doc_id"))
    return judge_urls(pages.join(labels.groupBy("doc_id").agg(F.max("bad").alias("bad")), "doc_id", "left"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best partners of every fiftieth embedding among all others, by inner product in steps of 1/256."""
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < float('infinity'))"
    vectors = table(spark, data_dir, "embeddings").where(finite).select("vec_id", vector.alias("vector"))
    return most_similar(vectors, vectors.where("vec_id % 50 = 0"), 5).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def replace_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data, keyed by the setting SURROGATE_KEY or a fresh key."""
    key = os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)
    return replace_personal_data(table(spark, data_dir, "documents"), key[:64])


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def write_and_read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files and read back where each lies, with a checksum."""
    folder = work_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_file(), END_ID)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
