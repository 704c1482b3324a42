"""Declared schemas of the raw export tables.

Reading with a declared schema binds columns by name (never by position)
and keeps types stable whatever the files hold.
"""

from __future__ import annotations



def _schema(spec: str) -> str:
    """Schemas are kept as DDL text; readers accept it directly (no session needed here)."""
    return spec


ALLOWANCE_COLUMNS = [
    "z1_allowance", "z2_allowance", "flexi_allowance", "flexi_comms_off", "doi_flexi",
    "driver_flexi", "market_allowance", "shift_disturbance_allowance", "sat_prem_x_5",
    "sun_premium", "additional_hours_p_t", "deputising_allowance", "skill_supplement",
    "typing_proficiency", "overtime", "childcare", "service_related_pay",
    "location_allowance", "all_included_premium", "all_other_included_items",
    "flexibility_allowance",
]

MULTISITE_COLUMNS = [
    ("employer_id", "BIGINT"), ("batch_id", "BIGINT"), ("loaded_at", "TIMESTAMP_NTZ"),
    ("payroll_number", "STRING"), ("pay_from_date", "DATE"), ("division", "STRING"),
    ("groups", "STRING"), ("area", "STRING"), ("team", "STRING"), ("location", "STRING"),
    ("job_title", "STRING"), ("status", "STRING"), ("category", "STRING"),
    ("service_length", "STRING"), ("notice_rule", "STRING"), ("ethnic_origin", "STRING"),
    ("nationality", "STRING"), ("gender", "STRING"), ("disabled", "STRING"),
    ("work_style", "STRING"), ("contract", "STRING"), ("appointment_type", "STRING"),
    ("marital_status", "STRING"), ("qualified_solicitor", "STRING"),
    ("benefit_level", "STRING"), ("currency", "STRING"), ("career_level", "STRING"),
    ("role_level", "STRING"), ("join_date", "DATE"), ("career_effective_date", "DATE"),
    ("company_tenure", "DOUBLE"), ("pay_amount", "DOUBLE"), ("hourly_equivalent", "DOUBLE"),
    ("hours_per_week", "DOUBLE"), ("days_per_week", "DOUBLE"),
    ("full_time_equivalent", "DOUBLE"), ("ft_hours", "DOUBLE"), ("ft_pay_amount", "DOUBLE"),
    ("tax", "STRING"), ("net_pay", "STRING"), ("total_gross", "STRING"),
    ("total_bonus_amount", "STRING"), ("pay_change_reason", "STRING"),
    ("career_change_reason", "STRING"), ("non_executive_director", "STRING"),
    ("payroll_name", "STRING"), ("post_name", "STRING"),
]

SCHEMAS: dict[str, str] = {
    "payslips_multisite": _schema(", ".join(f"{n} {t}" for n, t in MULTISITE_COLUMNS)),
    "payslips_annual": _schema(
        "employer_id BIGINT, batch_id BIGINT, loaded_at TIMESTAMP_NTZ, staff_ref STRING, "
        "start_date_last_position STRING, division STRING, team STRING, location STRING, "
        "category STRING, support_banding STRING, fee_earner_banding STRING, gender STRING, "
        "ethnic_category STRING, age INT, pt_hours DOUBLE, hours_pw DOUBLE, salary_pa DOUBLE, "
        "actual_salary_tp DOUBLE, total_allowances_month DOUBLE, bonus_annual DOUBLE, "
        "commission_annual DOUBLE, total_bonus_recipients DOUBLE, mat DOUBLE"),
    "payslips_hourly": _schema(
        "employer_id BIGINT, batch_id BIGINT, loaded_at TIMESTAMP_NTZ, employee_ref STRING, "
        "continuous_service_date STRING, birth_date STRING, hourly_pay DOUBLE, "
        "bonus_without_voucher DOUBLE, aggregate_bonus DOUBLE, full_pay_relevant_employee STRING, "
        "relevant_employee STRING, qualification_date STRING, notes STRING, gender STRING, "
        "location STRING, division STRING, category STRING, post_name STRING, job_level STRING, "
        "job_group STRING, ethnic_origin STRING, ethnic_grouping STRING, white_vs_bame STRING, "
        "full_time_equivalent DOUBLE"),
    "payslips_allowance": _schema(
        "employer_id BIGINT, batch_id BIGINT, loaded_at TIMESTAMP_NTZ, unique_id STRING, "
        "pay_point DOUBLE, main_band_range STRING, rank_band STRING, monthly_pay_basic DOUBLE, "
        "age DOUBLE, actual_worked_hours DOUBLE, full_time_equivalent DOUBLE, "
        "service_start_date DOUBLE, gender STRING, disability STRING, ft_pt STRING, "
        "ethnicity STRING, ethnic_origin STRING, spec_location_allowance DOUBLE, "
        + ", ".join(f"{c} DOUBLE" for c in ALLOWANCE_COLUMNS)),
    "price_pages": _schema(
        "page_id BIGINT, url STRING, requested_city STRING, fetched_at TIMESTAMP_NTZ, html STRING"),
    "price_docs": _schema("doc_id BIGINT, path STRING, written_at TIMESTAMP_NTZ, body STRING"),
    "pay_reviews": _schema(
        "review_id BIGINT, employer_id BIGINT, payroll_number STRING, reviewed_at TIMESTAMP_NTZ, "
        "review_label STRING, career_level_at_review INT, reviewer_note STRING"),
    "employers": _schema(
        "employer_id BIGINT, employer_name STRING, layout STRING, sector STRING, "
        "reference_city STRING, fte_hours DOUBLE, as_of_date DATE"),
    "cities": _schema("city_id BIGINT, city STRING, region STRING, population BIGINT"),
    "export_files": _schema(
        "file_id BIGINT, employer_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, body STRING"),
}

PAYROLL_TABLES = ["payslips_multisite", "payslips_annual", "payslips_hourly", "payslips_allowance"]


def column_names(table: str) -> list[str]:
    """Column names of a stored table, in declared order."""
    return [part.strip().split(" ")[0] for part in SCHEMAS[table].split(",")]
