"""DuckDB reference queries for default customer contacts and preferences."""

MISSING_CONTACTS = """
    SELECT customer_id,
           CASE WHEN email IS NOT NULL THEN 'Email' WHEN phone IS NOT NULL THEN 'Phone'
                ELSE 'Email' END AS contact_type,
           coalesce(lower(email), phone, 'user' || customer_id || '@example.com') AS contact_value
    FROM customer_profiles ANTI JOIN customer_contacts USING (customer_id)"""

ROTATED_PREFERENCES = """
    SELECT customer_id, p AS row_position,
           ['Email_Marketing', 'SMS_Alerts', 'Push_Notifications', 'Language', 'Contact_Time'][(p - 1) % 5 + 1]
               AS preference_type,
           CASE preference_type
               WHEN 'Email_Marketing' THEN ['Daily', 'Weekly', 'Monthly'][(p - 1) % 3 + 1]
               WHEN 'SMS_Alerts' THEN 'Security'
               WHEN 'Push_Notifications' THEN ['All', 'Recommendations', 'Reminders'][(5 * p - 1) % 3 + 1]
               WHEN 'Language' THEN ['EN', 'ES', 'FR', 'DE'][(7 * p - 1) % 4 + 1]
               ELSE 'Evening' END AS preference_value,
           true AS opted_in
    FROM (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS p FROM customer_profiles)"""
