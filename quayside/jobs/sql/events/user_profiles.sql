-- The newest version of each user.
SELECT user_id, country, plan FROM site_users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
