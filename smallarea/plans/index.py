"""Index-method queries and the job that moves the deprivation index onto postal zones."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.operators import crosswalk as cw
from smallarea.operators import distribution as dist
from smallarea.operators import postal_index, quality
from smallarea.sources.files import write_csv, write_partitioned
from smallarea.sources.tables import read_table


@dataclass
class IndexInputs:
    """The three index-method inputs and the crosswalk tables derived from the postal table."""

    index: DataFrame
    population: DataFrame
    postal: DataFrame
    crosswalk: DataFrame = field(init=False)
    dominant: DataFrame = field(init=False)

    def __post_init__(self):
        self.crosswalk = cw.build_crosswalk(self.postal)
        self.dominant = cw.dominant_zone(self.postal)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> IndexInputs:
        return cls(
            read_table(spark, tables_dir, "area_index"),
            read_table(spark, tables_dir, "area_population"),
            read_table(spark, tables_dir, "postal_codes"),
        )

    def assigned(self) -> DataFrame:
        return dist.assign_areas(self.index, self.population, self.dominant)

    def allocated(self) -> DataFrame:
        return dist.allocate_population(self.index, self.population, self.crosswalk)

    def distributions(self) -> dict[str, DataFrame]:
        assigned = self.assigned()
        return {
            "count": dist.count_distribution(assigned),
            "dominant": dist.dominant_distribution(assigned),
            "allocated": dist.allocated_distribution(self.allocated()),
        }


def assign_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index areas with population and dominant zone, as methods 1 and 2 use them."""
    return IndexInputs.load(spark, tables_dir).assigned()


def allocate_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index areas with population split across their zones by crosswalk weight."""
    return IndexInputs.load(spark, tables_dir).allocated()


def count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method 1: share of a zone's areas per quintile."""
    return dist.count_distribution(IndexInputs.load(spark, tables_dir).assigned())


def dominant_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method 2: share of a zone's population per quintile, areas whole in their dominant zone."""
    return dist.dominant_distribution(IndexInputs.load(spark, tables_dir).assigned())


def allocated_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method 3: share of a zone's weight-allocated population per quintile."""
    return dist.allocated_distribution(IndexInputs.load(spark, tables_dir).allocated())


def quintile_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigned areas per dimension and quintile."""
    return dist.quintile_frequencies(IndexInputs.load(spark, tables_dir).assigned())


def _comparison(inputs: IndexInputs) -> DataFrame:
    d = inputs.distributions()
    return dist.compare_methods(dist.tag_methods(d["count"], d["dominant"], d["allocated"]))


def index_method_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension and zone, each method's percentage in each quintile."""
    return _comparison(IndexInputs.load(spark, tables_dir))


def method_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest gap between two methods per dimension and zone."""
    return dist.method_disagreement(_comparison(IndexInputs.load(spark, tables_dir)))


def catchment_index_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method 3 over the whole catchment as one unit."""
    inputs = IndexInputs.load(spark, tables_dir)
    return dist.catchment_index_profile(inputs.allocated(), read_table(spark, tables_dir, "catchment_zones"))


def catchment_method_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three methods for the catchment as one unit, per dimension and quintile."""
    inputs = IndexInputs.load(spark, tables_dir)
    return dist.catchment_method_comparison(
        inputs.assigned(), inputs.allocated(), read_table(spark, tables_dir, "catchment_zones")
    )


def index_coverage_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated population lacking a quintile, per dimension and zone."""
    return dist.index_coverage_by_zone(IndexInputs.load(spark, tables_dir).allocated())


def straddler_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each zone's allocated population from areas split across zones."""
    inputs = IndexInputs.load(spark, tables_dir)
    return dist.straddler_impact(dist.index_population(inputs.index, inputs.population), inputs.crosswalk)


def zone_index_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-weighted mean quintile of each zone per dimension, by crosswalk weight."""
    return dist.zone_index_profile(IndexInputs.load(spark, tables_dir).allocated())


def zone_index_bivariate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated population of each zone by the quintiles of each pair of dimensions."""
    return dist.zone_index_bivariate(IndexInputs.load(spark, tables_dir).allocated())


def input_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, null ids and measures, distinct ids of the three inputs."""
    inputs = IndexInputs.load(spark, tables_dir)
    return quality.input_profiles(inputs.index, inputs.population, inputs.postal)


def join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before, after and unmatched at each lookup of the assignment."""
    inputs = IndexInputs.load(spark, tables_dir)
    return quality.join_coverage(inputs.index, inputs.population, inputs.dominant)


def population_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population before and after the index lookup."""
    return quality.population_check(
        read_table(spark, tables_dir, "area_index"), read_table(spark, tables_dir, "area_population")
    )


def count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether method 1 counts add up per zone."""
    return quality.count_check(count_distribution(spark, tables_dir))


def percentage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean summed percentages of the population methods."""
    d = IndexInputs.load(spark, tables_dir).distributions()
    return quality.percentage_check({"dominant": d["dominant"], "allocated": d["allocated"]})


def allocation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population entering the allocation beside what it allocates."""
    inputs = IndexInputs.load(spark, tables_dir)
    return quality.allocation_check(dist.index_population(inputs.index, inputs.population), inputs.allocated())


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas, zones, population and areas per zone of one run."""
    inputs = IndexInputs.load(spark, tables_dir)
    return quality.run_summary(dist.index_population(inputs.index, inputs.population), cw.ranked_pairs(inputs.postal))


def postal_code_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely index quintiles of every postal code."""
    inputs = IndexInputs.load(spark, tables_dir)
    return postal_index.postal_code_index(inputs.postal, inputs.population, inputs.index)


def run_postal_code_index_job(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Write the lookup as CSV with a header, replacing earlier output."""
    write_csv(postal_code_index(spark, tables_dir), out_path)
    return out_path


@dataclass
class IndexRun:
    """Paths the index job wrote and the reports it produced, as plain rows."""

    distributions_path: str
    comparison_path: str
    reports: dict[str, list[dict]]


def run_index_job(inputs: IndexInputs, distributions_path: str, comparison_path: str) -> IndexRun:
    """Move the index onto zones by all three methods, check them, export them and compare them.

    The three methods' distributions are written as one dataset partitioned
    by method and dimension, so a reader of one method or dimension reads
    only its folders. The comparison is written as CSV with a header. Both
    replace earlier output. The input profiles, join coverage, population,
    count, percentage and allocation checks and the run summary are returned
    as rows; each is a small aggregate.
    """
    d = inputs.distributions()
    tagged = dist.tag_methods(d["count"], d["dominant"], d["allocated"])
    write_partitioned(tagged, distributions_path, ["method", "dimension"])
    written = inputs.index.sparkSession.read.parquet(distributions_path)
    comparison = dist.compare_methods(written)
    write_csv(comparison, comparison_path)
    from_disk = {m: written.where(F.col("method") == m) for m in dist.METHODS}
    reports = {
        "input_profiles": quality.input_profiles(inputs.index, inputs.population, inputs.postal),
        "join_coverage": quality.join_coverage(inputs.index, inputs.population, inputs.dominant),
        "population_check": quality.population_check(inputs.index, inputs.population),
        "count_check": quality.count_check(from_disk["count"]),
        "percentage_check": quality.percentage_check(
            {"dominant": from_disk["dominant"], "allocated": from_disk["allocated"]}
        ),
        "allocation_check": quality.allocation_check(
            dist.index_population(inputs.index, inputs.population), inputs.allocated()
        ),
        "run_summary": quality.run_summary(
            dist.index_population(inputs.index, inputs.population), cw.ranked_pairs(inputs.postal)
        ),
    }
    return IndexRun(
        distributions_path,
        comparison_path,
        {name: [r.asDict() for r in df.collect()] for name, df in reports.items()},
    )
