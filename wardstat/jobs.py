"""One entry point per query: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding the landed Parquet tables.  Most jobs only
build a plan; those that fit models, keep state or feed several outputs from
one stage run Spark jobs and write stages when called.  The plan builders below
are shared with the whole refresh.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.materialize import materialize
from wardstat.plans import chapters
from wardstat.plans import facilities as fac
from wardstat.plans import indicators as ind_plans
from wardstat.plans import labels
from wardstat.plans import landing
from wardstat.plans import models
from wardstat.plans import names
from wardstat.plans import planning
from wardstat.plans import refresh
from wardstat.plans import quality
from wardstat.plans import reports
from wardstat.plans import serving
from wardstat.plans import star
from wardstat.plans import statistics
from wardstat.plans import tabulation
from wardstat.sources import catalog
from wardstat.sources import documents
from wardstat.sources import pages as page_src
from wardstat.sources.landed import Landed
from wardstat.sources.sinks import write_csv_table, write_text_documents
from wardstat.sources.tables import read_csv_table
from wardstat.streaming import facilities as stream_fac
from wardstat.streaming import monthly as stream_monthly
from wardstat.streaming import pages as page_ingest
from wardstat.streaming import revisions


# --------------------------------------------------------------------------
# Shared plan builders


def monthly_rows(landed: Landed) -> DataFrame:
    return star.landed_measure_rows({
        "admissions_month": landed.admissions_month(),
        "amount_month": landed.amount_month(),
        "stay_month": landed.stay_month(),
    })


def fact_of(landed: Landed) -> DataFrame:
    return star.monthly_fact(monthly_rows(landed))


def categories_of(landed: Landed) -> DataFrame:
    return star.category_fact(landed.admissions_chapter(), landed.chapter_names())


def dimension_of(landed: Landed) -> DataFrame:
    return star.unit_dimension(landed.municipality_docs(), landed.population_records(),
                               landed.bed_counts())


def indicators_of(landed: Landed) -> DataFrame:
    return ind_plans.indicator_table(dimension_of(landed), fact_of(landed), categories_of(landed))


class Stages:
    """The shared stages of one job, built once.

    Jobs that feed several outputs from the same stages (checks, serving,
    catalog) write each stage once to the checkpoint folder and read it
    back, instead of recomputing the landed-to-indicator chain per output.
    """

    def __init__(self, landed: Landed, materialized: bool = True):
        self.landed = landed
        self.materialized = materialized
        self._done: dict[str, object] = {}

    def _get(self, name, build, write=True):
        if name not in self._done:
            df = build()
            if write and self.materialized:
                df = materialize(df, name)
            self._done[name] = df
        return self._done[name]

    @property
    def fact(self) -> DataFrame:
        return self._get("fact", lambda: fact_of(self.landed))

    @property
    def dim(self) -> DataFrame:
        return self._get("dim", lambda: dimension_of(self.landed))

    @property
    def cats(self) -> DataFrame:
        return self._get("cats", lambda: categories_of(self.landed))

    @property
    def state(self) -> DataFrame:
        return self._get("state", lambda: star.state_fact(self.landed.admissions_state()), write=False)

    @property
    def ind(self) -> DataFrame:
        return self._get("ind", lambda: ind_plans.indicator_table(self.dim, self.fact, self.cats))

    @property
    def eligible(self) -> DataFrame:
        return self._get("eligible", lambda: models.model_eligible_units(self.ind))

    @property
    def trends(self) -> DataFrame:
        return self._get("trends", lambda: models.unit_trends(self.fact, self.ind))

    @property
    def ranking(self) -> DataFrame:
        return self._get("ranking", lambda: models.criticality_ranking(self.eligible))

    @property
    def model(self):
        return self._get("model", lambda: models.fit_clusters(self.eligible), write=False)

    @property
    def clusters(self) -> DataFrame:
        return self._get("clusters", lambda: self.model.clusters)

    @property
    def facilities(self) -> DataFrame:
        return self._get("facilities", lambda: fac.landed_facilities(self.landed.facility_docs()))


# --------------------------------------------------------------------------
# Star schema


def build_unit_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit dimension: hierarchy, population, beds and public beds per 10,000 inhabitants."""
    return dimension_of(Landed(spark, base_dir))


def build_monthly_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-by-month fact: latest landed revision of admissions, amount and stay, with mean cost."""
    return fact_of(Landed(spark, base_dir))


def build_category_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions per unit and ICD-10 chapter with display names, summary rows dropped."""
    return categories_of(Landed(spark, base_dir))


def build_state_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """National admissions per state and month with ISO months."""
    return star.state_fact(Landed(spark, base_dir).admissions_state())


# --------------------------------------------------------------------------
# Indicators


def build_indicator_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-unit indicators: totals, trimester change, demand, turnover, occupancy, cost, classes.

    The monthly tables are read once, into a stage that both totals and edge months come from."""
    landed = Landed(spark, base_dir)
    return ind_plans.indicator_table(dimension_of(landed), Stages(landed).fact, categories_of(landed))


def reload_csv_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the star schema and the indicators as CSV, replacing earlier files, and load them back typed.

    Returns the indicator table as loaded."""
    stages = Stages(Landed(spark, base_dir))
    root = out_dir or revisions.fresh_root(spark, "csv-exports")
    tables = {"dim_municipio": stages.dim, "fato_internacao_mes": stages.fact, "fato_cid_capitulo": stages.cats,
              "fato_uf_mes": stages.state, "mv_indicadores_municipio": stages.ind}
    for name, table in tables.items():
        write_csv_table(table, f"{root}/{name}")
    loaded = {name: read_csv_table(spark, f"{root}/{name}", table.schema) for name, table in tables.items()}
    return {name: materialize(table, name) for name, table in loaded.items()}["mv_indicadores_municipio"]


def indicators_sql_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL form of the indicators: NULL ratios for zero denominators, unrounded stay, half-away rounding."""
    landed = Landed(spark, base_dir)
    return ind_plans.indicators_view_frame(dimension_of(landed), fact_of(landed),
                                           categories_of(landed))


def alert_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capacity alert of each unit for every trailing 12-month window."""
    landed = Landed(spark, base_dir)
    return ind_plans.alert_history(fact_of(landed), dimension_of(landed))


def alert_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months where a unit's trailing 12-month alert changed class."""
    landed = Landed(spark, base_dir)
    return ind_plans.alert_transitions(ind_plans.alert_history(fact_of(landed), dimension_of(landed)))


def unit_annual_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit: admissions, exact amount and unweighted mean stay over the monthly fact."""
    return ind_plans.annual_totals(ind_plans.unit_rollup(fact_of(Landed(spark, base_dir))))


def trimester_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit: admissions in the first and last three months of the fact and their change."""
    return ind_plans.trimester_change(ind_plans.unit_rollup(Stages(Landed(spark, base_dir)).fact))


def dominant_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ICD-10 chapter with the most admissions in each unit."""
    return ind_plans.dominant_category(categories_of(Landed(spark, base_dir)))


# --------------------------------------------------------------------------
# Reports


def over_capacity_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Critical units with the highest estimated occupancy."""
    return reports.over_capacity_units(indicators_of(Landed(spark, base_dir)))


def bed_scarcity_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large acute-care units with the fewest public beds per 10,000 inhabitants."""
    return reports.bed_scarcity_units(indicators_of(Landed(spark, base_dir)))


def highest_cost_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units with at least 2,000 admissions and the highest mean cost per admission."""
    return reports.highest_cost_units(indicators_of(Landed(spark, base_dir)))


def regional_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per intermediate region: units, population, beds, admissions, money, cost, beds per 10k, alerts."""
    return reports.regional_panel(indicators_of(Landed(spark, base_dir)))


def critical_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions with the most critical units, then the most admissions."""
    return reports.critical_regions(reports.regional_panel(indicators_of(Landed(spark, base_dir))))


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of headline figures for reports."""
    return reports.headline_kpis(indicators_of(Landed(spark, base_dir)))


def alert_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of units per evaluated alert class, in severity order."""
    return reports.alert_distribution(indicators_of(Landed(spark, base_dir)))


def admission_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the largest units reach half of all admissions."""
    return reports.admission_concentration(indicators_of(Landed(spark, base_dir)))


def priority_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units to fetch facility details for: alerted units first, then by admissions."""
    return reports.priority_units(indicators_of(Landed(spark, base_dir)))


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions per ICD-10 chapter and share of the total."""
    return reports.category_share(categories_of(Landed(spark, base_dir)))


def leading_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chapters with the most admissions and their share."""
    return reports.leading_categories(reports.category_share(categories_of(Landed(spark, base_dir))))


def top_categories_per_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five chapters with the most admissions in each unit."""
    return reports.top_categories_per_unit(categories_of(Landed(spark, base_dir)))


def display_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short chapter labels and dotted thousands for display."""
    return reports.display_labels(reports.category_share(categories_of(Landed(spark, base_dir))))


def monthly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: admissions, amount and mean cost across units."""
    return reports.monthly_series(fact_of(Landed(spark, base_dir)))


def overall_trend_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line through the monthly admission totals."""
    return reports.overall_trend_line(reports.monthly_series(fact_of(Landed(spark, base_dir))))


def state_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions per state, ranked, with national total and share."""
    return reports.state_ranking(star.state_fact(Landed(spark, base_dir).admissions_state()))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct values and range of the month, chapter and state columns."""
    landed = Landed(spark, base_dir)
    return reports.table_profile(fact_of(landed), categories_of(landed),
                                 star.state_fact(landed.admissions_state()))


def orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact unit codes missing from the unit dimension."""
    landed = Landed(spark, base_dir)
    return reports.orphan_keys(fact_of(landed), categories_of(landed), dimension_of(landed))


# --------------------------------------------------------------------------
# Models


def eligible_of(landed: Landed) -> DataFrame:
    return models.model_eligible_units(indicators_of(landed))


def trends_of(landed: Landed) -> DataFrame:
    return models.unit_trends(fact_of(landed), indicators_of(landed))


def ranking_of(landed: Landed) -> DataFrame:
    return models.criticality_ranking(eligible_of(landed))


def model_eligible_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units entering the models: acute profile with public beds and admissions."""
    return eligible_of(Landed(spark, base_dir))


def standardized_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of the five clustering features over the eligible units."""
    return models.standardized_features(eligible_of(Landed(spark, base_dir)))


def criticality_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible units ranked by the composite criticality index."""
    return ranking_of(Landed(spark, base_dir))


def unit_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares admissions trend and growth class per qualifying unit."""
    landed = Landed(spark, base_dir)
    fact = Stages(landed).fact
    return models.unit_trends(fact, ind_plans.indicator_table(dimension_of(landed), fact, categories_of(landed)))


def trend_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of unit trends per growth class."""
    return models.trend_class_counts(trends_of(Landed(spark, base_dir)))


def fastest_growth_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units with real volume and an acceptable fit whose admissions grow fastest."""
    return reports.fastest_growth_units(trends_of(Landed(spark, base_dir)))


def cluster_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pressure profile of each eligible unit (K-Means on standardised indicators)."""
    return models.fit_clusters(eligible_of(Landed(spark, base_dir))).clusters


def cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pressure profile: units, mean occupancy, mean beds per 10k, admissions."""
    return models.cluster_summary(cluster_units(spark, base_dir))


def cluster_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart data for the cluster scatter: point weights, profile sizes, axis bounds."""
    return models.cluster_scatter(cluster_units(spark, base_dir))


def cluster_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette (Euclidean) of the unit clustering."""
    model = Stages(Landed(spark, base_dir)).model
    value, total = models.silhouette(model)
    return spark.createDataFrame([(model.k, total, value)], "k int, n bigint, silhouette double")


def sampled_silhouette(spark: SparkSession, base_dir: str, per_cluster: int = 200) -> DataFrame:
    """Silhouette estimated from a hash-chosen sample of each cluster, with its standard error."""
    model = Stages(Landed(spark, base_dir)).model
    found, total = models.sampled_silhouette(model, per_cluster)
    return spark.createDataFrame(
        [(model.k, total, found.scored, found.value, found.error, found.scored < total)],
        "k int, n bigint, amostra bigint, silhouette double, erro_padrao double, amostrado boolean")


def cluster_k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouettes of the best fit for each k from 2 to 7, those of plain distances with their standard error."""
    chosen = models.ClusterParams().k
    rows = [(x.k, x.squared, x.euclidean, x.error, x.inertia, x.k == chosen)
            for x in models.k_sweep(eligible_of(Landed(spark, base_dir)))]
    return spark.createDataFrame(rows, "k int, silhouette_quadratica double, silhouette double, erro_padrao double, "
                                       "inercia double, escolhido boolean")


def model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary figures of the cluster, ranking and trend models."""
    return _model_metrics(Stages(Landed(spark, base_dir)))


def _model_metrics(st: Stages) -> DataFrame:
    return models.model_metrics(st.model, st.clusters, st.eligible, st.ranking, st.trends)


# --------------------------------------------------------------------------
# Chapters by month and planning


def build_chapter_month_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions per unit, ICD-10 chapter and month, latest landed revision of each cell."""
    landed = Landed(spark, base_dir)
    return chapters.chapter_month_fact(landed.admissions_chapter_month(), landed.chapter_names())


def chapter_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares admissions trend and growth class per ICD-10 chapter."""
    return chapters.chapter_trends(build_chapter_month_fact(spark, base_dir))


def admission_rows(landed: Landed) -> DataFrame:
    return star.landed_measure_rows({"admissions_month": landed.admissions_month()})


def reporting_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How complete each month's admissions total was one to twelve months later."""
    return planning.reporting_delay(admission_rows(Landed(spark, base_dir)))


def regional_bed_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Public beds lacking and to spare per intermediate region."""
    landed = Landed(spark, base_dir)
    return planning.regional_bed_balance(fact_of(landed), dimension_of(landed))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unit's expected admissions for three months, with a test on the last three known ones."""
    return planning.demand_forecast(star.values_in_force(admission_rows(Landed(spark, base_dir))))


# --------------------------------------------------------------------------
# Statistics and leaderboards


def describe_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact summary statistics of the model indicators."""
    return statistics.describe_indicators(indicators_of(Landed(spark, base_dir)))


def approx_indicator_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of the indicators with a bounded rank error."""
    return statistics.approx_indicator_quantiles(indicators_of(Landed(spark, base_dir)))


def occupancy_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of estimated occupancy clipped to 0-200 in 45 bins."""
    return statistics.occupancy_histogram(indicators_of(Landed(spark, base_dir)))


def stay_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of mean stay clipped to 0-30 days in 60 bins."""
    return statistics.stay_histogram(indicators_of(Landed(spark, base_dir)))


def threshold_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and shares of units meeting each reporting threshold."""
    st = Stages(Landed(spark, base_dir))
    return statistics.threshold_counts(st.ind, st.trends)


def supply_pressure_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of beds per 10k and occupancy."""
    return statistics.supply_pressure_correlation(indicators_of(Landed(spark, base_dir)))


def unit_leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report leaderboards in one table."""
    st = Stages(Landed(spark, base_dir))
    return statistics.unit_leaderboards(st.ranking, st.trends, st.ind)


# --------------------------------------------------------------------------
# Documents, facilities and landing audits


def facilities_of(landed: Landed) -> DataFrame:
    return fac.landed_facilities(landed.facility_docs())


def land_facility_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities: 13 typed fields from the first readable document of each."""
    return fac.facility_table(Landed(spark, base_dir).facility_docs())


def facility_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per facility: snapshots, versions, fetch times and latest update date."""
    return fac.facility_snapshot_history(Landed(spark, base_dir).facility_docs())


def facility_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The facility register as dated versions, written beside a quarantine of unreadable documents."""
    return fac.write_facility_versions(Landed(spark, base_dir).facility_docs(), revisions.fresh_root(spark, "versions"))


def network_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit: inpatient facilities and surgical, obstetric and neonatal centres."""
    landed = Landed(spark, base_dir)
    return fac.network_capacity(indicators_of(landed), facilities_of(landed))


def neonatal_transfer_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest neonatal centre of each facility with an obstetric centre but none of its own."""
    return fac.neonatal_transfers(materialize(facilities_of(Landed(spark, base_dir)), "facilities"))


def strained_networks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facility networks of critical and warning units by occupancy."""
    landed = Landed(spark, base_dir)
    return fac.strained_networks(fac.network_capacity(indicators_of(landed), facilities_of(landed)))


def priority_facility_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inpatient facilities of the priority units, capped per unit and type."""
    landed = Landed(spark, base_dir)
    return fac.priority_facility_selection(reports.priority_units(indicators_of(landed)),
                                           facilities_of(landed))


def facility_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities per unit by type and administrative sphere, with shares."""
    return fac.facility_type_mix(facilities_of(Landed(spark, base_dir)))


def occupancy_by_region_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated occupancy per intermediate region and month."""
    landed = Landed(spark, base_dir)
    return reports.occupancy_by_region_month(fact_of(landed), dimension_of(landed))


def flatten_municipality_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per readable hierarchy document with its region names."""
    return documents.flatten_hierarchy(Landed(spark, base_dir).municipality_docs())


def normalize_unit_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accent-free and title-case forms of unit names."""
    return names.normalize_unit_names(documents.flatten_hierarchy(Landed(spark, base_dir).municipality_docs()))


def load_population_with_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population records written as a typed table and a reject log with one reason each."""
    return documents.load_population(Landed(spark, base_dir).population_records(),
                                     revisions.fresh_root(spark, "population"))


def revision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-month measures landed again with a different value."""
    return landing.revision_audit(monthly_rows(Landed(spark, base_dir)))


def unit_month_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-months missing some of the three monthly measures."""
    return landing.unit_month_completeness(monthly_rows(Landed(spark, base_dir)))


def crosstab_fact_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crosstab page cells against the landed monthly values."""
    landed = Landed(spark, base_dir)
    pages = landed.tab_pages()
    return landing.crosstab_fact_agreement(pages, page_src.crosstab_rows(pages), monthly_rows(landed))


def period_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw month label with its ISO form and row count."""
    landed = Landed(spark, base_dir)
    return landing.period_normalization([landed.admissions_month(), landed.amount_month(),
                                         landed.stay_month(), landed.admissions_state()])


# --------------------------------------------------------------------------
# Pages, options and tabulation


def extract_crosstab_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long rows of unit, column and value parsed from crosstab pages."""
    return page_src.crosstab_rows(Landed(spark, base_dir).tab_pages())


def bed_measures_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beds and public beds per unit parsed from bed crosstab pages."""
    return page_src.bed_measures(page_src.crosstab_rows(Landed(spark, base_dir).tab_pages()))


def extract_cube_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered options of every select list in landed form pages, with roles."""
    return page_src.cube_options(Landed(spark, base_dir).tab_pages())


def periods_from_filenames(spark: SparkSession, base_dir: str) -> DataFrame:
    """ISO months from the period file names offered by form pages."""
    return page_src.periods_from_filenames(page_src.cube_options(Landed(spark, base_dir).tab_pages()))


def resolve_option_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chapter names matched to filter options, ignoring case, accents and punctuation."""
    landed = Landed(spark, base_dir)
    return labels.resolve_option_labels(landed.chapter_names(), page_src.cube_options(landed.tab_pages()))


def tabulate_chapters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions of every unit by chapter in long form, zero cells shown."""
    landed = Landed(spark, base_dir)
    return tabulation.tabulate_chapters(categories_of(landed), dimension_of(landed))


def tabulate_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """A monthly measure of every unit over the latest months, zero cells shown."""
    landed = Landed(spark, base_dir)
    return tabulation.tabulate_measure(fact_of(landed), dimension_of(landed))


def free_tabulation(spark: SparkSession, base_dir: str,
                    requests: Sequence[tabulation.Tabulation] = tabulation.DEFAULT_TABULATIONS) -> DataFrame:
    """Answers to tabulation requests with any dimensions, months and filters, with totals."""
    landed, facts = Landed(spark, base_dir), {}
    if any(x.measure == "internacoes" for x in requests):
        facts["internacoes"] = materialize(
            chapters.chapter_month_fact(landed.admissions_chapter_month(), landed.chapter_names()), "chapter-months")
    if any(x.measure == "valor_total" for x in requests):
        facts["valor_total"] = materialize(fact_of(landed), "fact")
    return tabulation.tabulations(facts, requests)


# --------------------------------------------------------------------------
# Quality and serving


def state_of(landed: Landed) -> DataFrame:
    return star.state_fact(landed.admissions_state())


def reconcile_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission totals reconciled across the facts and the indicator table."""
    st = Stages(Landed(spark, base_dir))
    return quality.reconcile_totals(st.fact, st.state, st.ind, st.cats)


def check_indicator_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule checks on the indicator table."""
    st = Stages(Landed(spark, base_dir))
    return quality.check_indicator_rules(st.ind, st.dim)


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key, not-null, length and foreign-key checks on the star schema."""
    st = Stages(Landed(spark, base_dir))
    return quality.check_constraints(st.dim, st.fact, st.cats, st.state)


def check_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed label values against their declared domains."""
    st = Stages(Landed(spark, base_dir))
    return quality.check_domains(st.ind, st.trends)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All quality checks plus the closing run row."""
    st = Stages(Landed(spark, base_dir))
    return quality.quality_report(
        quality.reconcile_totals(st.fact, st.state, st.ind, st.cats),
        quality.check_indicator_rules(st.ind, st.dim),
        quality.check_constraints(st.dim, st.fact, st.cats, st.state),
        quality.check_domains(st.ind, st.trends))


def _summary_document(st: Stages) -> DataFrame:
    return serving.serving_summary_document(
        st.fact, reports.headline_kpis(st.ind), reports.monthly_series(st.fact),
        reports.category_share(st.cats), reports.state_ranking(st.state), _model_metrics(st))


def check_control_totals(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """Figures of a published summary document against the star schema.

    ``published`` is the path of the document; without one, it is published first."""
    st = Stages(Landed(spark, base_dir))
    if published is None:
        published = revisions.fresh_root(spark, "summary")
        write_text_documents(_summary_document(st), "documento", published)
    return quality.check_control_totals(quality.published_figures(spark.read.text(published)),
                                        quality.recomputed_figures(st.fact, st.dim, st.cats))


def load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the nine processed tables."""
    st = Stages(Landed(spark, base_dir))
    return reports.load_counts({
        "dim_municipio": st.dim, "fato_internacao_mes": st.fact, "fato_cid_capitulo": st.cats,
        "fato_uf_mes": st.state, "mv_indicadores_municipio": st.ind,
        "mv_clusters_municipio": st.clusters, "mv_ranking_criticidade": st.ranking,
        "mv_tendencia_municipio": st.trends,
        "cnes_estabelecimentos": st.facilities,
    })


def profile_of(landed: Landed, st: "Stages | None" = None) -> DataFrame:
    st = st or Stages(landed)
    return serving.unit_profile(st.ind, st.clusters, st.ranking, st.trends)


def unit_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicators joined with cluster profile, criticality rank and trend."""
    return profile_of(Landed(spark, base_dir))


def unit_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-ordered admissions series per unit."""
    return serving.unit_series(fact_of(Landed(spark, base_dir)))


def serving_unit_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON document per unit: profile, series and top chapters."""
    landed = Landed(spark, base_dir)
    st = Stages(landed)
    return serving.serving_unit_documents(profile_of(landed, st), serving.unit_series(st.fact),
                                          reports.top_categories_per_unit(st.cats))


def serving_summary_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary JSON document for dashboards."""
    return _summary_document(Stages(Landed(spark, base_dir)))


def search_units(spark: SparkSession, base_dir: str, nome: str | None = None, regiao: str | None = None,
                 alerta: str | None = None, ordem: str = "ocupacao_estimada_pct",
                 descending: bool = True) -> DataFrame:
    """Unit profiles filtered by name, region and alert, numbered by any indicator."""
    return reports.search_units(profile_of(Landed(spark, base_dir)), nome, regiao, alerta, ordem, descending)


# --------------------------------------------------------------------------
# Incremental and streaming jobs


def merge_monthly_revisions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Restartable upsert of landed monthly rows into a keyed table."""
    return revisions.merge_revisions(Landed(spark, base_dir), root or revisions.fresh_root(spark, "monthly-revisions"))


def incremental_page_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Parse newly landed crosstab pages once across runs."""
    return page_ingest.ingest_new_pages(Landed(spark, base_dir), root or revisions.fresh_root(spark, "page-ingest"))


def stream_monthly_admissions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per-unit admission totals kept by a stream that applies late revisions."""
    landed = Landed(spark, base_dir)
    root = root or revisions.fresh_root(spark, "stream-monthly")
    folder, files = landed.stream_source("admissions_month")
    stream_monthly.run_monthly_stream(spark, folder, landed.admissions_month().schema, root, file_filter=files)
    return stream_monthly.unit_totals(spark, root)


def stream_facility_first_seen(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each facility emitted once from its first document, as a stream."""
    landed = Landed(spark, base_dir)
    root = root or revisions.fresh_root(spark, "stream-facilities")
    folder, files = landed.stream_source("facility_docs")
    stream_fac.run_first_seen_stream(spark, folder, landed.facility_docs().schema, root, file_filter=files)
    return stream_fac.emitted_facilities(spark, root)


# --------------------------------------------------------------------------
# Catalog and the whole refresh


def publish_catalog(spark: SparkSession, base_dir: str, database: str = "wardstat",
                    location: str | None = None) -> DataFrame:
    """Tables and analytic views published to a catalog with comments."""
    st = Stages(Landed(spark, base_dir))
    tables = {
        "dim_municipio": st.dim, "fato_internacao_mes": st.fact, "fato_cid_capitulo": st.cats,
        "fato_uf_mes": st.state, "mv_indicadores_municipio": st.ind,
        "mv_clusters_municipio": st.clusters, "mv_ranking_criticidade": st.ranking,
        "mv_tendencia_municipio": st.trends,
        "cnes_estabelecimentos": st.facilities.drop("doc_seq"),
    }
    location = location or revisions.fresh_root(spark, "catalog")
    return catalog.publish_catalog(spark, tables, database, location)


def full_refresh_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch refresh, outputs written under one folder."""
    out_dir = out_dir or revisions.fresh_root(spark, "refresh")
    return refresh.run_refresh(spark, base_dir, out_dir)
