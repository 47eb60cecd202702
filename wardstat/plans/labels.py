"""Match chapter names to filter options of the form pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.text import label_key


def resolve_option_labels(requests: DataFrame, options: DataFrame) -> DataFrame:
    """First option with an equal normal form, else the first containing it.

    The requests are the fixed chapter lookup (21 rows), so they are the
    broadcast side of the ``contains`` join; options stream past them.
    Unmatched requests are restored by an equi left join on the request key.
    """
    req = requests.select("codigo_capitulo", "capitulo_cid10", label_key(F.col("capitulo_cid10")).alias("rk"))
    opt = (options.where(F.col("papel") == "filtro")
           .select("page_id", "lista", "posicao", "opcao", label_key(F.col("opcao")).alias("ok")))
    cand = opt.join(F.broadcast(req.select("codigo_capitulo", "rk")),
                    F.col("ok").contains(F.col("rk")))
    tier = F.when(F.col("ok") == F.col("rk"), F.lit(0)).otherwise(F.lit(1))
    best = cand.groupBy("codigo_capitulo").agg(
        F.min(F.struct(tier.alias("tier"), "page_id", "lista", "posicao", "opcao")).alias("m"))
    out = req.join(best, "codigo_capitulo", "left")
    return out.select("codigo_capitulo", "capitulo_cid10", F.col("m.page_id").alias("page_id"),
                      F.col("m.lista").alias("lista"), F.col("m.posicao").alias("posicao"),
                      F.col("m.opcao").alias("opcao"),
                      F.when(F.col("m.tier").isNotNull(), F.col("m.tier") == 0).alias("exato"))
