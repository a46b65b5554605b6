SELECT staging_class, trusted_class, count(*) AS requests FROM {{timed_requests}} GROUP BY ALL
