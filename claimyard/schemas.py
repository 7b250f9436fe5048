"""Schemas of the three source datasets. All columns are read by position as strings."""

from __future__ import annotations


def _numbered_fields(count: int, *prefixes: str) -> list[str]:
    """Return field names for a repeating group: every prefix with suffix 1, then 2, and so on."""
    return [f"{prefix}{slot}" for slot in range(1, count + 1) for prefix in prefixes]


def _prefixed_fields(prefix: str, suffixes: str) -> list[str]:
    return [f"{prefix}_{suffix}" for suffix in suffixes.split()]


def _address_fields(address_type: str) -> list[str]:
    return [
        f"provider_first_line_business_{address_type}_address",
        f"provider_second_line_business_{address_type}_address",
        *_prefixed_fields(
            f"provider_business_{address_type}_address",
            "city_name state_name postal_code country_code telephone_number fax_number",
        ),
    ]


# The seven fields of a monthly spending file.
CLAIM_FIELDS = (
    "billing_provider_npi_num",
    "servicing_provider_npi_num",
    "hcpcs_code",
    "claim_from_month",
    "total_patients",
    "total_claim_lines",
    "total_paid",
)

# The 48 fields of the public HCPCS procedure code list.
CODE_LIST_FIELDS = (
    *"hcpc seqnum recid long_description short_description".split(),
    *_numbered_fields(4, "price"),
    "mult_pi",
    *_numbered_fields(3, "cim"),
    *_numbered_fields(3, "mcm"),
    "statute",
    *_numbered_fields(8, "labcert"),
    *_numbered_fields(5, "xref"),
    *"cov asc_grp asc_dt opps opps_pi opps_dt procnote betos".split(),
    *_numbered_fields(5, "tos"),
    *"anest_bu add_dt act_eff_dt term_dt action_cd".split(),
)

TAXONOMY_SLOTS = 15
OTHER_IDENTIFIER_SLOTS = 50

# The 330 fields of the public NPI registry file.
REGISTRY_FIELDS = (
    *"npi entity_type_code replacement_npi employer_identification_number_ein".split(),
    "provider_organization_name_legal_business_name",
    "provider_last_name_legal_name",
    "provider_first_name",
    "provider_middle_name",
    "provider_name_prefix_text",
    "provider_name_suffix_text",
    "provider_credential_text",
    "provider_other_organization_name",
    "provider_other_organization_name_type_code",
    "provider_other_last_name",
    "provider_other_first_name",
    "provider_other_middle_name",
    "provider_other_name_prefix_text",
    "provider_other_name_suffix_text",
    "provider_other_credential_text",
    "provider_other_last_name_type_code",
    *_address_fields("mailing"),
    *_address_fields("practice_location"),
    "provider_enumeration_date",
    "last_update_date",
    "npi_deactivation_reason_code",
    "npi_deactivation_date",
    "npi_reactivation_date",
    "provider_sex_code",
    "authorized_official_last_name",
    "authorized_official_first_name",
    "authorized_official_middle_name",
    "authorized_official_title_or_position",
    "authorized_official_telephone_number",
    *_numbered_fields(
        TAXONOMY_SLOTS,
        "healthcare_provider_taxonomy_code_",
        "provider_license_number_",
        "provider_license_number_state_code_",
        "healthcare_provider_primary_taxonomy_switch_",
    ),
    *_numbered_fields(
        OTHER_IDENTIFIER_SLOTS,
        "other_provider_identifier_",
        "other_provider_identifier_type_code_",
        "other_provider_identifier_state_",
        "other_provider_identifier_issuer_",
    ),
    "is_sole_proprietor",
    "is_organization_subpart",
    "parent_organization_lbn",
    "parent_organization_tin",
    "authorized_official_name_prefix_text",
    "authorized_official_name_suffix_text",
    "authorized_official_credential_text",
    *_numbered_fields(TAXONOMY_SLOTS, "healthcare_provider_taxonomy_group_"),
    "certification_date",
)
