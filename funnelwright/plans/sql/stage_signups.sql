SELECT therapist_id, signup_date, referral_source, state, insurance_accepted, active_6m FROM signups
