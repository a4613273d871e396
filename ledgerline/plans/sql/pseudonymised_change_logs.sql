-- The three logs with ids, keys and personal details replaced by keyed hashes.
WITH acc AS (
    SELECT CASE WHEN id = '' THEN '' ELSE sha256('test-secret' || id) END AS id, op, ts,
        CASE WHEN data IS NULL THEN NULL ELSE {
            'account_id': CASE WHEN data.account_id = '' THEN '' ELSE sha256('test-secret' || data.account_id) END,
            'name': CASE WHEN data.name = '' THEN '' ELSE sha256('test-secret' || data.name) END,
            'address': CASE WHEN data.address = '' THEN '' ELSE sha256('test-secret' || data.address) END,
            'phone_number': CASE WHEN data.phone_number = '' THEN '' ELSE sha256('test-secret' || data.phone_number) END,
            'email': CASE WHEN data.email = '' THEN '' ELSE sha256('test-secret' || data.email) END,
            'savings_account_id': CASE WHEN data.savings_account_id = '' THEN '' ELSE sha256('test-secret' || data.savings_account_id) END,
            'card_id': CASE WHEN data.card_id = '' THEN '' ELSE sha256('test-secret' || data.card_id) END
        } END AS data,
        CASE WHEN "set" IS NULL THEN NULL ELSE {
            'account_id': CASE WHEN "set".account_id = '' THEN '' ELSE sha256('test-secret' || "set".account_id) END,
            'name': CASE WHEN "set".name = '' THEN '' ELSE sha256('test-secret' || "set".name) END,
            'address': CASE WHEN "set".address = '' THEN '' ELSE sha256('test-secret' || "set".address) END,
            'phone_number': CASE WHEN "set".phone_number = '' THEN '' ELSE sha256('test-secret' || "set".phone_number) END,
            'email': CASE WHEN "set".email = '' THEN '' ELSE sha256('test-secret' || "set".email) END,
            'savings_account_id': CASE WHEN "set".savings_account_id = '' THEN '' ELSE sha256('test-secret' || "set".savings_account_id) END,
            'card_id': CASE WHEN "set".card_id = '' THEN '' ELSE sha256('test-secret' || "set".card_id) END
        } END AS "set",
        received_at
    FROM account_events
),
crd AS (
    SELECT CASE WHEN id = '' THEN '' ELSE sha256('test-secret' || id) END AS id, op, ts,
        CASE WHEN data IS NULL THEN NULL ELSE {
            'card_id': CASE WHEN data.card_id = '' THEN '' ELSE sha256('test-secret' || data.card_id) END,
            'card_number': CASE WHEN data.card_number = '' THEN '' ELSE sha256('test-secret' || data.card_number) END,
            'credit_used': data.credit_used,
            'monthly_limit': data.monthly_limit,
            'status': data.status
        } END AS data,
        CASE WHEN "set" IS NULL THEN NULL ELSE {
            'card_id': CASE WHEN "set".card_id = '' THEN '' ELSE sha256('test-secret' || "set".card_id) END,
            'card_number': CASE WHEN "set".card_number = '' THEN '' ELSE sha256('test-secret' || "set".card_number) END,
            'credit_used': "set".credit_used,
            'monthly_limit': "set".monthly_limit,
            'status': "set".status
        } END AS "set",
        received_at
    FROM card_events
),
sav AS (
    SELECT CASE WHEN id = '' THEN '' ELSE sha256('test-secret' || id) END AS id, op, ts,
        CASE WHEN data IS NULL THEN NULL ELSE {
            'savings_account_id': CASE WHEN data.savings_account_id = '' THEN '' ELSE sha256('test-secret' || data.savings_account_id) END,
            'balance': data.balance,
            'interest_rate_percent': data.interest_rate_percent,
            'status': data.status
        } END AS data,
        CASE WHEN "set" IS NULL THEN NULL ELSE {
            'savings_account_id': CASE WHEN "set".savings_account_id = '' THEN '' ELSE sha256('test-secret' || "set".savings_account_id) END,
            'balance': "set".balance,
            'interest_rate_percent': "set".interest_rate_percent,
            'status': "set".status
        } END AS "set",
        received_at
    FROM savings_events
),
/*payloads*/
SELECT log, id, op, ts, payload, received_at FROM payloads
