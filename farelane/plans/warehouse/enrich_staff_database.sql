SELECT employee_id, first_name, last_name, city, postal_code
FROM data_scientists
LEFT JOIN offices USING (office_id)
