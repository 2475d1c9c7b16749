"""The relevance corpus: input tables and every table derived from them.

A ``Corpus`` binds a Spark session to one input folder (judgments,
descriptions, product_attributes) and builds derived tables on demand. Tables
that many jobs share, or that must be kept for reuse (vocabulary, stems,
inverse document frequencies, word-vector models, pair features, the feature
table), are saved in the corpus' workspace, so each is computed once and later
jobs read it back with a short lineage.

Field populations follow the original pipeline: title and query statistics
come from usable judgments (one per id) before any join; description
statistics from description rows; attribute statistics from the pairs, where
a product's attribute text counts once per pair and a product without
attributes counts as the list ``[""]``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchmatch.functions import similarity as S
from searchmatch.functions.labels import binarize, threshold_prediction
from searchmatch.operators import catalog, embedding, judgments, overlap, vocabulary, weighting
from searchmatch.operators.skew import hot_keys, salted_join
from searchmatch.plans.workspace import Workspace
from searchmatch.sources.tables import read_descriptions_with_row_key, read_table

INPUT_TABLES = ("judgments", "descriptions", "product_attributes")
FIELDS = ("title", "query", "description", "attributes")
DEFAULT_SEED = 42

# The sixteen scalar features in the order of numbered feature set 20.
ALL16 = (
    "cos_title_t", "cos_desc_t", "cos_attr_t", "cos_title_w", "cos_desc_w", "cos_attr_w",
    "jacc_title", "jacc_desc", "jacc_attr", "comm_title", "comm_desc", "comm_attr",
    "query_length", "title_ratio", "desc_ratio", "attr_ratio",
)
# The thirteen features that involve no trained model.
EXACT13 = (
    "cos_title_t", "cos_desc_t", "cos_attr_t", "jacc_title", "jacc_desc", "jacc_attr",
    "comm_title", "comm_desc", "comm_attr", "query_length", "title_ratio", "desc_ratio",
    "attr_ratio",
)
SIM9 = ALL16[:9]


#: Tasks that train word vectors together. The vectors depend on it, so it is the same on every cluster.
WORD2VEC_PARTITIONS = 8


class Corpus:
    """Inputs and derived tables of one relevance data set."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        workspace: Workspace | None = None,
        num_buckets: int = weighting.NUM_BUCKETS,
        seed: int = DEFAULT_SEED,
        word2vec_partitions: int = WORD2VEC_PARTITIONS,
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.ws = workspace or Workspace.for_inputs(spark, self.data_dir, INPUT_TABLES)
        self.num_buckets = num_buckets
        self.seed = seed
        self.word2vec_partitions = word2vec_partitions
        self._idf_vectors = {}

    # ------------------------------------------------------------------ inputs
    @property
    def judgments(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "judgments")

    @property
    def descriptions(self) -> DataFrame:
        return read_descriptions_with_row_key(self.spark, self.data_dir)

    @property
    def attributes(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "product_attributes")

    # ----------------------------------------------------------------- cleaned
    @property
    def valid(self) -> DataFrame:
        """Usable judgments, one per id, all columns plus label and relevant."""
        return judgments.valid_judgments(self.judgments)

    @property
    def labels(self) -> DataFrame:
        return judgments.judgment_labels(self.judgments)

    @property
    def known_labels(self) -> DataFrame:
        """``labels``, read back without cleaning them again once the stems of the judgments are saved."""
        if self.ws.is_complete("judgment_stems"):
            return self.labelled_stems.select("id", "product_uid", "label", "relevant")
        return self.labels

    @property
    def attribute_docs(self) -> DataFrame:
        return catalog.attribute_documents(self.attributes)

    # -------------------------------------------------------------- vocabulary
    def _token_counts(self, table: str) -> DataFrame:
        """(token, n_occurrences) of one input table's texts."""
        if table == "judgments":
            return vocabulary.token_occurrences(judgments.one_per_id(self.judgments), ["product_title", "search_term"])
        if table == "descriptions":
            return vocabulary.token_occurrences(self.descriptions, ["product_description"])
        return vocabulary.token_occurrences(self.attribute_docs, ["attributes"])

    def _known_vocabularies(self) -> dict[str, DataFrame]:
        """Complete vocabularies of single tables."""
        names = {table: f"vocabulary_{table}" for table in INPUT_TABLES}
        return {table: self.spark.read.parquet(self.ws.path(name)) for table, name in names.items() if self.ws.is_complete(name)}

    def table_vocabulary(self, table: str) -> DataFrame:
        """(token, stem, n_occurrences) with every token of one input table, which needs no other table.

        Tokens that a saved vocabulary has already are not stemmed again.
        """
        if self.ws.is_complete("vocabulary"):
            return self.vocabulary
        build = lambda: vocabulary.extend_vocabulary([self._token_counts(table)], list(self._known_vocabularies().values()))
        return self.ws.table(f"vocabulary_{table}", build)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """(token, stem, n_occurrences) of all input tables, saved for later text jobs to join to."""

        def build():
            known = self._known_vocabularies()
            counts = [known[t].select("token", "n_occurrences") if t in known else self._token_counts(t) for t in INPUT_TABLES]
            return vocabulary.extend_vocabulary(counts, list(known.values()))

        return self.ws.table("vocabulary", build)

    def _stem(self, table: str, docs: DataFrame, keys: list[str], fields: dict[str, str], carry: list[str] | None = None) -> DataFrame:
        """``vocabulary.look_up_stems`` with the vocabulary of ``table``."""
        return vocabulary.look_up_stems(docs, keys, fields, self.table_vocabulary(table), carry)

    @cached_property
    def _judgment_texts(self) -> DataFrame:
        """(id, product_uid, title_stems, query_stems, label, relevant) for every distinct judgment id, saved.

        Both last columns are null for unusable judgments, so no later job cleans or joins the labels again.
        """

        def build():
            parsed = judgments.with_parsed_label(judgments.one_per_id(self.judgments))
            usable = F.col("reason").isNull()
            rows = parsed.withColumns({"relevant": F.when(usable, binarize(F.col("label"))), "label": F.when(usable, F.col("label"))})
            fields = {"title_stems": "product_title", "query_stems": "search_term"}
            return self._stem("judgments", rows, ["id"], fields, ["product_uid", "label", "relevant"])

        return self.ws.table("judgment_stems", build)

    @property
    def judgment_stems(self) -> DataFrame:
        """(id, product_uid, title_stems, query_stems) for every distinct judgment id."""
        return self._judgment_texts.drop("label", "relevant")

    @cached_property
    def description_stems(self) -> DataFrame:
        """(product_uid, desc_row, desc_stems) for every description row."""
        return self.ws.table(
            "description_stems",
            lambda: self._stem("descriptions", self.descriptions, ["desc_row"], {"desc_stems": "product_description"}, ["product_uid"]),
        )

    @cached_property
    def attribute_stems(self) -> DataFrame:
        """(product_uid, attr_stems) for every attribute document."""
        return self.ws.table(
            "attribute_stems", lambda: self._stem("product_attributes", self.attribute_docs, ["product_uid"], {"attr_stems": "attributes"})
        )

    @property
    def stemmed_tokens(self) -> DataFrame:
        """(field, doc_key, stems) rows of the four fields."""
        js = self.judgment_stems
        return (
            js.select(F.lit("title").alias("field"), F.col("id").alias("doc_key"), F.col("title_stems").alias("stems"))
            .unionByName(js.select(F.lit("query").alias("field"), F.col("id").alias("doc_key"), F.col("query_stems").alias("stems")))
            .unionByName(
                self.description_stems.select(
                    F.lit("description").alias("field"), F.col("product_uid").alias("doc_key"), F.col("desc_stems").alias("stems")
                )
            )
            .unionByName(
                self.attribute_stems.select(
                    F.lit("attributes").alias("field"), F.col("product_uid").alias("doc_key"), F.col("attr_stems").alias("stems")
                )
            )
        )

    # ------------------------------------------------------------ populations
    @property
    def labelled_stems(self) -> DataFrame:
        """Usable judgments (one per id) with label, relevant and both stem lists."""
        return self._judgment_texts.where("relevant is not null").select("id", "product_uid", "label", "relevant", "title_stems", "query_stems")

    @cached_property
    def hot_products(self) -> DataFrame | None:
        """Products holding more judgments than one task should join alone."""
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        hot = hot_keys(self.known_labels.select("product_uid"), "product_uid", partitions)
        return hot.cache() if hot is not None else None

    @cached_property
    def pair_counts(self) -> DataFrame:
        """(product_uid, n_pairs): pairs per product, from two per-product counts."""
        per_judgments = self.known_labels.groupBy("product_uid").agg(F.count("*").alias("n_j"))
        per_desc = self.descriptions.groupBy("product_uid").agg(F.count("*").alias("n_d"))
        return per_judgments.join(per_desc, "product_uid").select(
            "product_uid", (F.col("n_j") * F.col("n_d")).alias("n_pairs")
        )

    @property
    def pair_attribute_stems(self) -> DataFrame:
        """(product_uid, n_pairs, attr_stems) for products with pairs; no attributes gives [""]."""
        return self.pair_counts.join(self.attribute_stems.hint("merge"), "product_uid", "left").select(
            "product_uid",
            "n_pairs",
            F.coalesce(F.col("attr_stems"), F.array(F.lit(""))).alias("attr_stems"),
        )

    def population(self, field: str) -> tuple[DataFrame, str, str | None]:
        """(documents, stems column, weight column) of a field's statistics population."""
        if field == "title":
            return self.labelled_stems.where(F.col("title_stems").isNotNull()), "title_stems", None
        if field == "query":
            return self.labelled_stems.where(F.col("query_stems").isNotNull()), "query_stems", None
        if field == "description":
            return self.description_stems.where(F.col("desc_stems").isNotNull()), "desc_stems", None
        if field == "attributes":
            return self.pair_attribute_stems, "attr_stems", "n_pairs"
        raise ValueError(f"unknown field {field!r}")

    # -------------------------------------------------------------------- idf
    def _field_idf(self, group: str) -> DataFrame:
        """(field, bucket, n_docs, df, idf) of ``judgments`` (title and query), ``description`` or ``attributes``, saved."""

        def build():
            n = self.num_buckets
            if group != "judgments":
                docs, stems, weight = self.population(group)
                freq = weighting.document_frequencies(docs, stems, weight, n).withColumn("field", F.lit(group))
                return weighting.idf_table(freq, (group,), n)
            # Titles and queries share one population: count both in one pass.
            tagged = lambda field: F.struct(F.lit(field).alias("field"), weighting.document_buckets(F.col(f"{field}_stems"), n).alias("b"))
            title_query = (
                self.labelled_stems.select(F.explode(F.array(tagged("title"), tagged("query"))).alias("x"))
                .select("x.field", F.explode("x.b").alias("bucket"))
                .groupBy("field", "bucket")
                .agg(F.count("*").alias("df"))
            )
            return weighting.idf_table(title_query, ("title", "query"), n)

        return self.ws.table(f"idf_{group}", build)

    @property
    def idf_statistics(self) -> DataFrame:
        """(field, bucket, n_docs, df, idf) for the four fields."""
        parts = [self._field_idf(group) for group in ("judgments", "description", "attributes")]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def idf_vector(self, field: str):
        """The field's idf as a vector. Fields are fitted one by one, each from its own tables alone."""
        if field not in self._idf_vectors:
            stats = self._field_idf("judgments" if field in ("title", "query") else field)
            self._idf_vectors[field] = weighting.idf_vector(stats.where(F.col("field") == field), self.num_buckets)
        return self._idf_vectors[field]

    def unhashed_idf(self) -> DataFrame:
        parts = []
        for field in FIELDS:
            docs, stems, weight = self.population(field)
            parts.append(weighting.unhashed_idf(docs, stems, weight).select(F.lit(field).alias("field"), "*"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ---------------------------------------------------------- tf-idf vectors
    def judgment_vectors(self, keep_vectors: bool = False) -> DataFrame:
        """Usable judgments with title (t_*) and query (q_*) TF-IDF parts and norms."""
        df = weighting.weighted_vectors(self.labelled_stems, "title_stems", self.idf_vector("title"), "t", self.num_buckets, keep_vectors)
        return weighting.weighted_vectors(df, "query_stems", self.idf_vector("query"), "q", self.num_buckets, keep_vectors)

    def description_vectors(self) -> DataFrame:
        return weighting.weighted_vectors(
            self.description_stems, "desc_stems", self.idf_vector("description"), "d", self.num_buckets
        )

    @property
    def product_texts(self) -> DataFrame:
        """(product_uid, desc_row, desc_stems, attr_stems) for every description row."""
        attributes = self.pair_attribute_stems.select("product_uid", "attr_stems")
        return self.description_stems.join(attributes.hint("merge"), "product_uid", "left")

    def product_texts_of(self, products: DataFrame) -> DataFrame:
        """``product_texts`` of the given product_uids, judged or not.

        One without a description row has one with a null text, and one without attributes has [""].
        """
        described = products.join(self.description_stems.hint("merge"), "product_uid", "left")
        return described.join(self.attribute_stems.hint("merge"), "product_uid", "left").select(
            "product_uid",
            F.coalesce("desc_row", F.lit(0)).alias("desc_row"),
            "desc_stems",
            F.coalesce("attr_stems", F.array(F.lit(""))).alias("attr_stems"),
        )

    # ---------------------------------------------------------- pair features
    def _pair_join(self, per_judgment: DataFrame, per_row: DataFrame) -> DataFrame:
        """Join per-judgment columns to per-description-row columns, hot products spread out."""
        return salted_join(per_judgment, per_row, "product_uid", ["id"], "inner", hot=self.hot_products)

    def exact_features(self, texts: DataFrame, products: DataFrame, hot: DataFrame | None, *carry: str) -> DataFrame:
        """The thirteen exact features and the set-Jaccard scores of each text row with each row of its product.

        ``texts`` has id, product_uid, title_stems, query_stems and ``carry``; ``products`` is as
        ``product_texts``; ``hot`` names products that the join spreads over tasks.
        """
        idf = {field: self.idf_vector(field).toArray() for field in FIELDS}

        def hashed(rows, columns, *keep):
            """``rows`` with the hashes, buckets and measures of each field's stems, in place of the stems."""
            found = {}
            for field, (stems, x) in columns.items():
                found[f"{x}_words"], found[f"{x}_buckets"] = overlap.with_hashes(F.col(stems), self.num_buckets)
            rows = rows.select(*keep, *[column.alias(name) for name, column in found.items()])
            return rows.withColumns({x: overlap.measures(idf[field])(f"{x}_words", f"{x}_buckets") for field, (_, x) in columns.items()})

        def compared(rows, columns):
            """``rows`` with the overlap of the query with each field."""
            pair = lambda field, x: overlap.overlap(idf["query"], idf[field])("q_words", "q_buckets", f"{x}_words", f"{x}_buckets")
            return rows.withColumns({f"{x}_both": pair(field, x) for field, x in columns.items()})

        def scores(x, name):
            """The field's cosine, overlap counts and ratios."""
            both, q, own = F.col(f"{x}_both"), F.col("q"), F.col(x)
            words, q_words, common = F.col(f"{x}_words"), F.col("q_words"), both["common"]
            union = own["different"] + q["different"] - both["shared"]
            return [
                S.cosine(both["dot"], q["norm"], own["norm"]).alias(f"cos_{name}_t"),
                S.bag_jaccard(common, words, q_words).alias(f"jacc_{name}"),
                common.alias(f"comm_{name}"),
                S.coverage(common, S.token_count(q_words)).alias(f"{name}_ratio"),
                F.when(union > 0, both["shared"] / union).otherwise(F.lit(0.0)).alias(f"sjacc_{name}"),
            ]

        q = hashed(texts, {"title": ("title_stems", "t"), "query": ("query_stems", "q")}, "id", "product_uid", *carry)
        length = S.token_count(F.col("q_words")).alias("query_length")
        per_text = compared(q, {"title": "t"}).select("id", "product_uid", *carry, "q_words", "q_buckets", "q", length, *scores("t", "title"))
        per_row = hashed(products, {"description": ("desc_stems", "d"), "attributes": ("attr_stems", "a")}, "product_uid", "desc_row")
        pairs = compared(salted_join(per_text, per_row, "product_uid", ["id"], "inner", hot), {"description": "d", "attributes": "a"})
        titles = [c for c in per_text.columns if c not in ("id", "product_uid", *carry, "q_words", "q_buckets", "q")]
        found = pairs.select("id", "product_uid", "desc_row", *carry, *titles, *scores("d", "desc"), *scores("a", "attr"))
        return found.select("id", "product_uid", "desc_row", *carry, *EXACT13, "sjacc_title", "sjacc_desc", "sjacc_attr")

    @cached_property
    def pair_features(self) -> DataFrame:
        """Every pair with label, relevant and its ``exact_features``, saved."""
        build = lambda: self.exact_features(self.labelled_stems, self.product_texts, self.hot_products, "label", "relevant")
        return self.ws.table("pair_features", build)

    @cached_property
    def title_coverage(self) -> DataFrame:
        """(id, product_uid, label, relevant, title_ratio) of every pair, saved.

        It needs only judgments and the products of description rows, so jobs on
        title coverage don't wait for the other features.
        """

        def build():
            length = S.token_count(F.col("query_stems"))
            common = S.common_words(F.col("title_stems"), F.col("query_stems"))
            per_judgment = self.labelled_stems.select(
                "id", "product_uid", "label", "relevant", S.coverage(common, length).alias("title_ratio")
            )
            pairs = self._pair_join(per_judgment, self.descriptions.select("product_uid"))
            return pairs.select("id", "product_uid", "label", "relevant", "title_ratio")

        return self.ws.table("title_coverage", build)

    def attribute_pairs(self, attributes: DataFrame) -> DataFrame:
        """``attributes``, which has a row for each product, for every pair: id and its columns."""
        rows = self.descriptions.select("product_uid").join(attributes.hint("merge"), "product_uid")
        return self._pair_join(self.known_labels.select("id", "product_uid"), rows)

    @property
    def threshold_predictions(self) -> DataFrame:
        return self.title_coverage.select(
            "id",
            "product_uid",
            "title_ratio",
            "relevant",
            threshold_prediction(F.col("title_ratio")).alias("prediction"),
        )

    # ---------------------------------------------------------- word vectors
    def word_model(self, field: str):
        """The Word2Vec model of one field, fitted once and saved."""
        from pyspark.ml.feature import Word2VecModel

        def fit():
            docs, stems, weight = self.population(field)
            if weight is None:
                keys = {"title": ["id"], "query": ["id"], "description": ["desc_row"]}[field]
                docs = docs.select(*keys, stems).sortWithinPartitions(*keys)
            else:
                docs = embedding.replicate(docs.select("product_uid", stems, weight), weight, "product_uid")
            return embedding.fit_word_vectors(docs, stems, self.seed, self.word2vec_partitions)

        return self.ws.model(f"word2vec_{field}", fit, Word2VecModel.load)

    def word_models(self, fields: tuple[str, ...] = FIELDS) -> dict:
        """Word2Vec models of several fields, the missing ones fitted concurrently.

        Each fit has serial phases (vocabulary count, driver collect, broadcast);
        submitting the fields together overlaps them.
        """
        with ThreadPoolExecutor(max_workers=len(fields)) as pool:
            return dict(zip(fields, pool.map(self.word_model, fields)))

    def shared_word_model(self):
        """One Word2Vec model over the sentences of all four fields together."""
        from pyspark.ml.feature import Word2VecModel

        def fit():
            parts = []
            for field in FIELDS:
                docs, stems, weight = self.population(field)
                if weight is None:
                    docs = docs.sortWithinPartitions("desc_row" if field == "description" else "id")
                else:
                    docs = embedding.replicate(docs.select("product_uid", stems, weight), weight, "product_uid")
                parts.append(docs.select(F.col(stems).alias("stems")))
            return embedding.fit_word_vectors(reduce(DataFrame.union, parts), "stems", self.seed, self.word2vec_partitions)

        return self.ws.model("word2vec_shared", fit, Word2VecModel.load)

    def embedded_pairs(self, texts: DataFrame, products: DataFrame, hot: DataFrame | None, models: dict, *carry: str) -> DataFrame:
        """The three embedding cosines of each text row with each row of its product.

        The arguments are as for ``exact_features``; ``models`` has a word-vector model for each field.
        Texts are joined to their products as stems, which are far shorter than embeddings, unless the vectors
        of the searches' words are too many to be sent to every task.
        """
        t = embedding.add_embedding(texts, models["title"], "title_stems", "title_w2v", ["id"])
        t = embedding.add_embedding(t, models["query"], "query_stems", "search_w2v", ["id"])
        cos_title = overlap.vector_cosine(F.col("title_w2v"), F.col("search_w2v"))
        as_stems = embedding.fits_tasks(models["query"])
        search = F.col("query_stems") if as_stems else F.col("search_w2v").cast("array<float>").alias("search_w2v")
        per_text = t.select("id", "product_uid", *carry, search, cos_title.alias("cos_title_w"))
        row = ["product_uid", "desc_row"]
        p = embedding.add_embedding(products, models["description"], "desc_stems", "desc_w2v", row)
        p = embedding.add_embedding(p, models["attributes"], "attr_stems", "attr_w2v", row)
        pairs = salted_join(per_text, p.select(*row, "desc_w2v", "attr_w2v"), "product_uid", ["id"], "inner", hot)
        if as_stems:
            pairs = embedding.add_embedding(pairs, models["query"], "query_stems", "search_w2v", ["id", "desc_row"])
        cosine = lambda x: overlap.vector_cosine(F.col(f"{x}_w2v"), F.col("search_w2v")).alias(f"cos_{x}_w")
        return pairs.select("id", *row, *carry, "cos_title_w", cosine("desc"), cosine("attr"))

    def embedding_cosines(self, shared: bool = False) -> DataFrame:
        """(id, product_uid, desc_row, cos_title_w, cos_desc_w, cos_attr_w) per pair."""
        columns = ["id", "product_uid", "desc_row", "cos_title_w", "cos_desc_w", "cos_attr_w"]
        if not shared and self.ws.is_complete("scored_pairs"):
            return self.scored_pairs.select(columns)
        models = dict.fromkeys(FIELDS, self.shared_word_model()) if shared else self.word_models()
        return self.embedded_pairs(self.labelled_stems, self.product_texts, self.hot_products, models).select(columns)

    # ----------------------------------------------------------- feature table
    @cached_property
    def scored_pairs(self) -> DataFrame:
        """Every pair with label, relevant and its sixteen scalar features, saved.

        Jobs that need no vectors read this small table and don't wait for the feature table.
        """

        def build():
            embedded = self.embedded_pairs(self.labelled_stems, self.product_texts, self.hot_products, self.word_models())
            joined = self.pair_features.join(embedded.drop("product_uid").hint("merge"), ["id", "desc_row"])
            return joined.select("id", "product_uid", *ALL16, "label", "desc_row", "relevant")

        return self.ws.table("scored_pairs", build)

    def feature_table_path(self) -> str:
        return self.ws.path("feature_table")

    @cached_property
    def feature_table(self) -> DataFrame:
        """The saved feature table: every pair with the 22 feature-table columns.

        Besides those columns it keeps ``desc_row``, ``relevant`` and
        the MLlib sparse-vector form of the two TF-IDF columns
        (``title_tfidf_vec``, ``search_tfidf_vec``) so model sweeps assemble
        features without rebuilding them. The vectors are made from the stems
        as the rows are written, so none is shuffled.
        """

        def build():
            pairs, models, n = self.scored_pairs, self.word_models(("title", "query")), self.num_buckets
            rows = pairs.join(self.judgment_stems.drop("product_uid").hint("merge"), "id")
            fields = (("title", "t", "title"), ("query", "q", "search"))
            for field, _, name in fields:
                rows = embedding.add_embedding(rows, models[field], f"{field}_stems", f"{name}_w2v", ["id", "desc_row"])
            for field, prefix, name in fields:
                stems = f"{field}_stems"
                rows = weighting.weighted_vectors(rows, stems, self.idf_vector(field), prefix, n, keep_vectors=True)
                rows = rows.withColumn(f"{name}_tfidf", weighting.nonzero_map(F.col(f"{prefix}_idx"), F.col(f"{prefix}_val")))
                rows = rows.withColumnRenamed(f"{prefix}_vec", f"{name}_tfidf_vec")
            return rows.select(*FEATURE_TABLE_COLUMNS, "desc_row", "relevant", "title_tfidf_vec", "search_tfidf_vec")

        return self.ws.table("feature_table", build)


FEATURE_TABLE_COLUMNS = (
    "id", "product_uid", *ALL16, "label", "title_tfidf", "search_tfidf", "title_w2v", "search_w2v",
)

_CORPORA: dict[tuple[str, str], Corpus] = {}


def corpus_for(spark: SparkSession, data_dir: str) -> Corpus:
    """The corpus of ``data_dir``, reused for as long as its input files stay the same."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    workspace = Workspace.for_inputs(spark, key[1], INPUT_TABLES)
    if key not in _CORPORA or _CORPORA[key].ws.root != workspace.root:
        _CORPORA[key] = Corpus(spark, data_dir, workspace)
    return _CORPORA[key]
