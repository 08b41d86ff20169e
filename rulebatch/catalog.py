"""Named reports and jobs over a folder of input tables.

Each entry takes ``(spark, root)`` and returns the report as a DataFrame; the
command line (``python -m rulebatch``) and the test suite use this table.
"""

from __future__ import annotations

from rulebatch.plans import (
    arrears,
    close,
    collection,
    debt,
    deferral,
    fines,
    loyalty,
    pathways,
    portfolio,
    quality,
    risk,
    service,
    staff,
    statements,
)
from rulebatch.streaming import jobs as streams
from rulebatch.streaming import reminders

REPORTS = {
    # bank
    "loyalty_points": loyalty.run_loyalty_points,
    "loyalty_points_by_type": loyalty.run_loyalty_points_by_type,
    "credit_amount_previous_year": loyalty.run_credit_amount_previous_year,
    "self_employed_bonus_rate": loyalty.run_self_employed_bonus_rate,
    "repeat_borrowers": loyalty.run_repeat_borrowers,
    "loyalty_point_rejects": loyalty.run_loyalty_point_rejects,
    "customer_directory": loyalty.run_customer_directory,
    "loyalty_points_history": loyalty.run_loyalty_points_history,
    "deferral_rate_by_product": deferral.run_deferral_rate_by_product,
    "last_installment_per_loan": deferral.run_last_installment_per_loan,
    "loan_loss_provision": arrears.run_loan_loss_provision,
    "customer_peak_debt": debt.run_customer_peak_debt,
    # clinic: fines
    "late_payment_fines": fines.run_late_payment_fines,
    "payment_reminders_stream": reminders.run_payment_reminders_stream,
    "bill_collection_curve": collection.run_bill_collection_curve,
    "care_pathways": pathways.run_care_pathways,
    "daily_fine_rate": fines.run_daily_fine_rate,
    "late_payment_fines_backfill": fines.run_late_payment_fines_backfill,
    "fines_by_speciality": fines.run_fines_by_speciality,
    "top_fined_patients": fines.run_top_fined_patients,
    "late_fines_ordered_report": fines.run_late_fines_ordered_report,
    "senior_discount_by_payment": fines.run_senior_discount_by_payment,
    "late_payment_share_by_month": fines.run_late_payment_share_by_month,
    "payment_load_lag": fines.run_payment_load_lag,
    "approx_fine_quantiles": fines.run_approx_fine_quantiles,
    "patient_roster": fines.run_patient_roster,
    "patient_account_statement": statements.run_patient_account_statement,
    # clinic: community service and visits
    "community_service_assignment": service.run_community_service_assignment,
    "doctor_visit_counts": service.run_doctor_visit_counts,
    "clinic_run_summary": service.run_clinic_run_summary,
    "doctor_placement": service.run_doctor_placement,
    "community_service_audit": service.run_community_service_audit,
    "community_service_by_unit": service.run_community_service_by_unit,
    "doctor_directory": service.run_doctor_directory,
    "visits_by_unit_month": service.run_visits_by_unit_month,
    "visits_by_doctor_month": service.run_visits_by_doctor_month,
    "patient_visit_history": service.run_patient_visit_history,
    "speciality_monthly_visits": service.run_speciality_monthly_visits,
    "approx_distinct_patients_by_speciality": service.run_approx_distinct_patients_by_speciality,
    "approx_doctor_visit_quantiles": service.run_approx_doctor_visit_quantiles,
    # staff
    "employee_credentials": staff.run_employee_credentials,
    "employee_usernames": staff.run_employee_usernames,
    "employee_initial_passwords": staff.run_employee_initial_passwords,
    "surname_letters": staff.run_surname_letters,
    "employee_tenure_years": staff.run_employee_tenure_years,
    "credential_reconciliation": staff.run_credential_reconciliation,
    # portfolio
    "customer_credit_history": portfolio.run_customer_credit_history,
    "credit_portfolio_by_product_year": portfolio.run_credit_portfolio_by_product_year,
    "installment_status_by_credit": portfolio.run_installment_status_by_credit,
    "overdue_installments": portfolio.run_overdue_installments,
    "credit_orphans": portfolio.run_credit_orphans,
    "installment_dedup": portfolio.run_installment_dedup,
    "installment_schedule_faults": portfolio.run_installment_schedule_faults,
    "loan_delinquency_migration": arrears.run_loan_delinquency_migration,
    # quality
    "input_constraint_audit": quality.run_input_constraint_audit,
    "visit_quarantine": quality.run_visit_quarantine,
    "payment_dedup": quality.run_payment_dedup,
    "payment_orphans": quality.run_payment_orphans,
    "unpaid_visits": quality.run_unpaid_visits,
    "billing_by_speciality_year": quality.run_billing_by_speciality_year,
    "clinic_yearly_close": close.run_clinic_yearly_close,
    "approx_heavy_hitter_doctors": close.run_approx_heavy_hitter_doctors,
    # streams replayed from stored tables
    "doctor_visit_counts_stream": streams.run_doctor_visit_counts_stream,
    "daily_visit_counts_stream": streams.run_daily_visit_counts_stream,
    "loyalty_points_stream": streams.run_loyalty_points_stream,
    "late_payment_fines_stream": streams.run_late_payment_fines_stream,
    "late_payment_risk_model": risk.run_late_payment_risk_model,
}
