SELECT therapist_id, signup_date, referral_source, state, insurance_accepted, active_6m, change_id AS last_change_id
FROM changed_therapists
