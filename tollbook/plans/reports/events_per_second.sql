SELECT epoch_second, count(*) AS requests FROM {{line_records}} GROUP BY ALL
