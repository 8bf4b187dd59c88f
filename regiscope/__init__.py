"""regiscope: Spark jobs that clean, enrich and report on a healthcare provider registry.

The library reads the provider registry file, its weekly updates and deactivation lists,
the specialty code list, a ZIP-to-county crosswalk, county names and saved county
population replies.  It validates and normalizes the provider records, picks each
provider's primary specialty, assigns each provider to one county, scores data quality
and publishes the clean table, report views, statistics and CSV exports.

Every job is a composition of DataFrame transformations built from native Spark
expressions, so Catalyst can prune columns, push filters into the scans and keep the
work inside whole-stage code generation.
"""

__version__ = "0.1.0"
