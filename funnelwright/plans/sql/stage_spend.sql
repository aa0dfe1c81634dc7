SELECT spend_id, channel, spend_date, spend_usd, campaign FROM spend
