"""Fair-lending queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.dataset import Dataset
from tractwise.plans.fairness import applicants, neighbourhoods


def racial_denial_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each applicant group's denial rate with white non-Hispanic applicants', by metro."""
    dataset = Dataset(spark, data_dir)
    return applicants.racial_denial_disparity(dataset.purchases, dataset.metros)


def stratified_denial_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lender's crude and stratified minority denial odds."""
    return applicants.stratified_denial_odds(Dataset(spark, data_dir).purchases)


def denial_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each metro's minority denial gap is explained by applicant finances."""
    dataset = Dataset(spark, data_dir)
    return applicants.denial_gap_decomposition(dataset.purchases, dataset.metros)


def matched_applicant_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lender's denial rates for minority and income-matched white applicants."""
    return applicants.matched_applicant_gap(Dataset(spark, data_dir).purchases)


def cited_reason_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and co-occurrence of denial reasons for each race group."""
    return applicants.cited_reason_pairs(Dataset(spark, data_dir).purchases)


def collateral_gap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether denials in a metro's minority-majority tracts cite collateral more often."""
    dataset = Dataset(spark, data_dir)
    return neighbourhoods.collateral_gap_test(
        dataset.purchases, dataset.demographics, dataset.metros
    )


def minority_decile_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute denial metrics per metro and decile of tract minority share."""
    dataset = Dataset(spark, data_dir)
    return neighbourhoods.minority_decile_gradient(
        dataset.denials, dataset.demographics, dataset.metros
    )


def tract_income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute denial metrics by metro, income band and tract type."""
    dataset = Dataset(spark, data_dir)
    return neighbourhoods.tract_income_bands(
        dataset.denials, dataset.demographics, dataset.metros
    )


def appraisal_value_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare property values with the tract median, by metro, tract type and outcome."""
    dataset = Dataset(spark, data_dir)
    return neighbourhoods.appraisal_value_gap(
        dataset.purchases, dataset.demographics, dataset.metros
    )


def loan_pricing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loan pricing by market, year and tract type."""
    dataset = Dataset(spark, data_dir)
    return neighbourhoods.loan_pricing_gap(dataset.purchases, dataset.demographics)


def metro_segregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segregation indices and tract denial rates for white, Black and Hispanic residents."""
    dataset = Dataset(spark, data_dir)
    return neighbourhoods.metro_segregation(
        dataset.purchases, dataset.demographics, dataset.metros
    )
