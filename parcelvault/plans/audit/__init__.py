"""Data quality audits and profiling for the star schema, its raw inputs and the change feeds."""

from parcelvault.plans.audit.business_keys import (
    address_near_duplicates,
    business_key_collisions,
)
from parcelvault.plans.audit.constraints import (
    foreign_key_audit,
    length_audit,
    not_null_audit,
    primary_key_audit,
    star_orphan_counts,
    star_row_counts,
)
from parcelvault.plans.audit.feeds import late_update_report, load_conflict_report
from parcelvault.plans.audit.profiles import (
    approx_heavy_keys,
    approx_key_cardinality,
    approx_measure_quantiles,
)
from parcelvault.plans.audit.rules import fact_rule_audit, package_limit_audit

JOBS = (
    star_row_counts,
    star_orphan_counts,
    foreign_key_audit,
    primary_key_audit,
    not_null_audit,
    length_audit,
    fact_rule_audit,
    package_limit_audit,
    business_key_collisions,
    address_near_duplicates,
    late_update_report,
    load_conflict_report,
    approx_key_cardinality,
    approx_measure_quantiles,
    approx_heavy_keys,
)
