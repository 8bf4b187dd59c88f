"""Column names, stored widths and published headers of the registry tables."""

from __future__ import annotations

# Number of (taxonomy code, primary switch) slots in a registry record.
TAXONOMY_SLOTS = 15


def taxonomy_code_col(i: int) -> str:
    return f"healthcare_provider_taxonomy_code_{i}"


def taxonomy_switch_col(i: int) -> str:
    return f"healthcare_provider_primary_taxonomy_switch_{i}"


TAXONOMY_CODE_COLS = [taxonomy_code_col(i) for i in range(1, TAXONOMY_SLOTS + 1)]
TAXONOMY_SWITCH_COLS = [taxonomy_switch_col(i) for i in range(1, TAXONOMY_SLOTS + 1)]
TAXONOMY_SLOT_COLS = [c for i in range(1, TAXONOMY_SLOTS + 1)
                      for c in (taxonomy_code_col(i), taxonomy_switch_col(i))]

# The 13 name and address columns that the cleaning job trims and cuts.
TEXT_COLS = [
    "provider_organization_name",
    "provider_other_organization_name",
    "provider_last_name",
    "provider_first_name",
    "provider_middle_name",
    "provider_name_prefix",
    "provider_name_suffix",
    "provider_credential",
    "provider_location_address_1",
    "provider_location_address_2",
    "provider_city",
    "provider_state",
    "provider_postal_code",
]

# The 45 registry columns the cleaning job reads, in file order.
REGISTRY_COLS = ["npi", "entity_type_code"] + TEXT_COLS + TAXONOMY_SLOT_COLS

# Published file header of each of the 45 columns (the public registry file layout).
PUBLISHED_HEADERS = {
    "npi": "NPI",
    "entity_type_code": "Entity Type Code",
    "provider_organization_name": "Provider Organization Name (Legal Business Name)",
    "provider_other_organization_name": "Provider Other Organization Name",
    "provider_last_name": "Provider Last Name (Legal Name)",
    "provider_first_name": "Provider First Name",
    "provider_middle_name": "Provider Middle Name",
    "provider_name_prefix": "Provider Name Prefix Text",
    "provider_name_suffix": "Provider Name Suffix Text",
    "provider_credential": "Provider Credential Text",
    "provider_location_address_1": "Provider First Line Business Practice Location Address",
    "provider_location_address_2": "Provider Second Line Business Practice Location Address",
    "provider_city": "Provider Business Practice Location Address City Name",
    "provider_state": "Provider Business Practice Location Address State Name",
    "provider_postal_code": "Provider Business Practice Location Address Postal Code",
    **{taxonomy_code_col(i): f"Healthcare Provider Taxonomy Code_{i}"
       for i in range(1, TAXONOMY_SLOTS + 1)},
    **{taxonomy_switch_col(i): f"Healthcare Provider Primary Taxonomy Switch_{i}"
       for i in range(1, TAXONOMY_SLOTS + 1)},
}

# Stored width of each kept registry column, in characters (staging table rules).
STAGING_WIDTHS = {
    "npi": 10,
    "entity_type_code": 10,
    "provider_organization_name": 100,
    "provider_other_organization_name": 100,
    "provider_last_name": 100,
    "provider_first_name": 100,
    "provider_middle_name": 100,
    "provider_name_prefix": 20,
    "provider_name_suffix": 20,
    "provider_credential": 100,
    "provider_location_address_1": 100,
    "provider_location_address_2": 100,
    "provider_city": 100,
    "provider_state": 50,
    "provider_postal_code": 20,
    **{c: 20 for c in TAXONOMY_CODE_COLS},
    **{c: 10 for c in TAXONOMY_SWITCH_COLS},
}

# Width of each text column in the clean table; longer trimmed values are cut.
CLEAN_WIDTHS = {
    "provider_organization_name": 200,
    "provider_other_organization_name": 200,
    "provider_last_name": 100,
    "provider_first_name": 100,
    "provider_middle_name": 100,
    "provider_name_prefix": 10,
    "provider_name_suffix": 10,
    "provider_credential": 50,
    "provider_location_address_1": 100,
    "provider_location_address_2": 100,
    "provider_city": 100,
    "provider_state": 50,
    "provider_postal_code": 10,
}

ENTITY_NAME_WIDTH = 200
TAXONOMY_LABEL_WIDTH = 100

# Columns of the clean provider table, in table order, with their Spark SQL types.
CLEAN_COLUMNS = [
    ("npi", "string"),
    ("entity_type_code", "int"),
    ("entity_type", "string"),
    ("entity_name", "string"),
    ("provider_organization_name", "string"),
    ("provider_last_name", "string"),
    ("provider_first_name", "string"),
    ("provider_middle_name", "string"),
    ("provider_name_prefix", "string"),
    ("provider_name_suffix", "string"),
    ("provider_credential", "string"),
    ("provider_other_organization_name", "string"),
    ("provider_location_address_1", "string"),
    ("provider_location_address_2", "string"),
    ("provider_city", "string"),
    ("provider_state", "string"),
    ("provider_postal_code", "string"),
    ("provider_postal_code_clean", "string"),
    ("primary_taxonomy_code", "string"),
    ("primary_taxonomy_switch", "string"),
    ("taxonomy_grouping", "string"),
    ("taxonomy_classification", "string"),
    ("taxonomy_specialization", "string"),
    ("county_fips", "string"),
    ("county_name", "string"),
    ("state_name", "string"),
    ("zip_county_ratio", "decimal(5,4)"),
    ("has_complete_address", "boolean"),
    ("has_valid_zip", "boolean"),
    ("has_primary_taxonomy", "boolean"),
    ("has_county_info", "boolean"),
    ("data_quality_score", "int"),
    ("created_at", "timestamp_ntz"),
    ("updated_at", "timestamp_ntz"),
]
CLEAN_COLS = [name for name, _ in CLEAN_COLUMNS]

# Columns of the export view, in view order.
EXPORT_COLS = [
    "npi", "entity_type", "entity_name", "provider_location_address_1",
    "provider_location_address_2", "provider_city", "provider_state",
    "provider_postal_code_clean", "county_name", "state_name", "primary_taxonomy_code",
    "taxonomy_grouping", "taxonomy_classification", "taxonomy_specialization",
    "data_quality_score",
]

# Crosswalk columns; the four ratios are exact decimals once loaded.
CROSSWALK_TEXT_COLS = ["zip", "county", "usps_zip_pref_city", "usps_zip_pref_state"]
CROSSWALK_RATIO_COLS = ["res_ratio", "bus_ratio", "oth_ratio", "tot_ratio"]
RATIO_TYPE = "decimal(15,10)"

COUNTY_NAME_COLS = ["fipscounty", "countyname_fips", "state", "cbsa_code", "cbsa_name",
                    "ssa_code", "state_name", "countyname_rate"]
TAXONOMY_COLS = ["code", "grouping", "classification", "specialization"]

# Census reply fields: the population service's names for the measures we load.
CENSUS_NAME = "NAME"
CENSUS_POPULATION = "B01001_001E"
CENSUS_INCOME = "B19013_001E"
CENSUS_HOME_VALUE = "B25077_001E"
CENSUS_STATE = "state"
CENSUS_COUNTY = "county"
