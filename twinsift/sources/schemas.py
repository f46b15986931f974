"""Declared schemas of all input tables, with columns in table order. An entity's first column is its primary key."""

CUSTOMER_FIELDS = """
    first_name string, last_name string, middle_name string, gender string, date_of_birth date,
    email string, phone string, created_date date, last_updated_date date, status string"""

CUSTOMER_SCHEMAS = {
    "customer_profiles": f"customer_id bigint, {CUSTOMER_FIELDS}",
    "customer_addresses": """
        address_id bigint, customer_id bigint, address_type string, address_line_1 string,
        address_line_2 string, city string, state string, postal_code string, country string,
        is_primary boolean""",
    "customer_contacts": """
        contact_id bigint, customer_id bigint, contact_type string, contact_value string,
        preferred_contact_method boolean""",
    "customer_preferences": """
        preference_id bigint, customer_id bigint, preference_type string, preference_value string,
        opted_in boolean""",
    "customer_transactions": """
        transaction_id bigint, customer_id bigint, transaction_date date, transaction_amount float,
        transaction_type string, payment_method string""",
}

PROVIDER_SCHEMAS = {
    "providers": """
        provider_id bigint, first_name string, middle_name string, last_name string, suffix string,
        prefix string, full_name string, gender string, date_of_birth date, provider_type string,
        employment_type string, taxonomy_code string, npi_number string, languages_spoken string,
        is_accepting_patients boolean, primary_specialty string, secondary_specialties string,
        last_updated_date date, created_date date, status string""",
    "provider_specialities": """
        speciality_id bigint, provider_id bigint, specialty_type string, specialty_name string,
        board_certified boolean, certifying_board string, certification_status string,
        certification_date date, recertification_date date, expiration_date date,
        specialty_status string, specialty_start_date date, specialty_end_date date""",
    "provider_licenses": """
        license_credential_id bigint, provider_id bigint, license_type string, license_number int,
        issuing_authority string, state_of_licensure string, license_status string,
        effective_date date, expiration_date date, credential_type string, credentialing_body string,
        certification_number int, certification_status string, verification_date date""",
    "provider_affiliations": """
        affiliation_id bigint, provider_id bigint, affiliation_type string,
        affiliated_organization_name string, start_date date, end_date date, affiliation_status string,
        role string, facility_location string, privileges_type string, specialty_affiliation string,
        affiliation_source string""",
    "provider_locations": """
        address_location_id bigint, provider_id bigint, location_id string, location_type string,
        facility_name string, address_line_1 string, address_line_2 string, city string, state string,
        postal_code string, country string, phone_number string, fax_number string,
        operating_hours string, location_status string, effective_date date, end_date date""",
    "provider_contacts": """
        contact_id bigint, provider_id bigint, contact_type string, phone_number string,
        phone_type string, phone_extension string, email_address string, email_type string,
        fax_number string, preferred_contact_method string, availability_hours string,
        emergency_contact_name string, emergency_contact_relationship string,
        emergency_contact_phone string""",
    "provider_networks": """
        network_id bigint, provider_id bigint, participation_id string, network_name string,
        network_type string, participation_status string, participation_effective_date date,
        participation_end_date date, tier_level string, plan_name string, plan_id string,
        region_coverage string, delegated boolean, credentialed_by_network boolean,
        contract_type string, reimbursement_model string, contact_name string, contact_phone string,
        contact_email string""",
    "provider_employment": """
        employment_contract_id bigint, provider_id bigint, employment_id string, employer_name string,
        employment_type string, job_title string, department string, specialty string,
        contract_type string, contract_id string, employment_status string, start_date date,
        end_date date, contract_renewal_date date, work_location string, supervisor_name string,
        supervisor_contact string, compensation_model string, nda_signed boolean,
        non_compete_signed boolean""",
    "provider_education": """
        education_training_id bigint, provider_id bigint, education_id string, education_type string,
        institution_name string, program_name string, degree_awarded string, field_of_study string,
        start_date date, end_date date, graduation_date date, is_completed boolean,
        education_status string, institution_location string, accreditation_status string,
        verification_status string, verified_by string, verification_date date,
        certificate_received boolean, license_eligible boolean, training_type string""",
    "provider_metrics": """
        performance_metric_id bigint, provider_id bigint, metric_id string, metric_name string,
        metric_type string, measurement_period_start date, measurement_period_end date,
        metric_value float, metric_unit string, benchmark_value float, benchmark_source string,
        performance_rating string, rating_scale string, risk_adjusted boolean, quality_program string,
        specialty_relevant boolean, data_source string, verified_by string, verification_date date""",
    "provider_identifiers": """
        identifier_id bigint, provider_id bigint, identifier_type string, identifier_value string,
        issuing_authority string, issuing_state string, country string, identifier_status string,
        effective_date date, expiration_date date""",
    "provider_digital_presence": """
        digital_presence_id bigint, provider_id bigint, platform_name string, platform_type string,
        profile_url string, username_or_handle string, profile_status string, last_updated_date date,
        is_verified boolean, display_on_directory boolean, digital_contact_email string,
        engagement_score float, reputation_rating float, reviews_count int, review_source string""",
}

FEED_SCHEMAS = {
    "license_intake": """
        batch_name string, provider_id bigint, license_type string, license_number string,
        issuing_authority string, state_of_licensure string, license_status string,
        effective_date string, expiration_date string, credential_type string,
        credentialing_body string, certification_number string, certification_status string,
        verification_date string""",
    "customer_changes": f"""
        change_id bigint, customer_id bigint, change_type string, changed_at timestamp,
        {CUSTOMER_FIELDS}""",
    "match_reviews": """
        review_id bigint, left_id bigint, right_id bigint, is_match boolean, reviewer string,
        reviewed_at timestamp""",
    "provider_vectors": "provider_id bigint, embedding array<float>",
}

SCHEMAS = {**CUSTOMER_SCHEMAS, **PROVIDER_SCHEMAS, **FEED_SCHEMAS}


def column_types(table: str) -> list[tuple[str, str]]:
    """Return a table's declared columns as (name, type) pairs, comparable with ``DataFrame.dtypes``."""
    return [tuple(column.split()) for column in SCHEMAS[table].split(",")]


def column_names(table: str) -> list[str]:
    return [name for name, _ in column_types(table)]
