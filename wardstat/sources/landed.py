"""Access to the landed tables.

Landed inputs are Parquet tables named after their content.  The readers
select the columns each job needs so Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MONTHLY_MEASURES = {
    "admissions_month": "internacoes",
    "amount_month": "valor_total",
    "stay_month": "media_permanencia",
}


# Declared schemas of the landed tables; reading with a declared schema
# skips footer-based inference and pins the column types.
LANDED_SCHEMAS = {
    "admissions_month": "codigo string, municipio string, periodo string, internacoes double, extraido_em timestamp",
    "amount_month": "codigo string, municipio string, periodo string, valor_total double, extraido_em timestamp",
    "stay_month": "codigo string, municipio string, periodo string, media_permanencia double, "
                  "extraido_em timestamp",
    "admissions_chapter": "codigo string, municipio string, capitulo_cid10 string, internacoes double",
    "admissions_chapter_month": "codigo string, municipio string, capitulo_cid10 string, periodo string, "
                                "internacoes double, extraido_em timestamp",
    "chapter_names": "codigo_capitulo string, capitulo_cid10 string",
    "admissions_state": "codigo string, uf string, periodo string, internacoes double",
    "bed_counts": "codigo string, municipio string, leitos_existentes bigint, leitos_sus bigint",
    "population_records": "response_id bigint, position int, d1c string, d1n string, d3n string, v string",
    "municipality_docs": "line_no bigint, body string",
    "facility_docs": "doc_seq bigint, buscado_em timestamp, documento string",
    "tab_pages": "page_id string, content binary",
}


class Landed:
    """Lazy handle on the landed tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in LANDED_SCHEMAS:
            reader = reader.schema(LANDED_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def stream_source(self, name: str) -> tuple[str, str]:
        """The folder and the file-name pattern from which a stream reads a
        table, whether it is one file or a folder of part files."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if files.getFileStatus(path).isDirectory():
            return self.path(name), "*.parquet"
        return self.base_dir, f"{name}.parquet"

    # Named accessors keep call sites readable.
    def admissions_month(self):
        return self.table("admissions_month")

    def amount_month(self):
        return self.table("amount_month")

    def stay_month(self):
        return self.table("stay_month")

    def admissions_chapter(self):
        return self.table("admissions_chapter")

    def admissions_chapter_month(self):
        return self.table("admissions_chapter_month")

    def chapter_names(self):
        return self.table("chapter_names")

    def admissions_state(self):
        return self.table("admissions_state")

    def bed_counts(self):
        return self.table("bed_counts")

    def population_records(self):
        return self.table("population_records")

    def municipality_docs(self):
        return self.table("municipality_docs")

    def facility_docs(self):
        return self.table("facility_docs")

    def tab_pages(self):
        return self.table("tab_pages")
