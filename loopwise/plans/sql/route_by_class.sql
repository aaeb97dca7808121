SELECT *, 'traffic-' || swiss10Class AS topic FROM traffic_records
