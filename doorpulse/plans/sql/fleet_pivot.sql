SELECT country_name, count(*) FILTER (door_type = 'Pedestrian Slider') AS pedestrian_doors,
       count(*) FILTER (door_type = 'Industrial Roller') AS industrial_doors,
       count(*) FILTER (door_type = 'Garage Lifter') AS garage_doors, count(*) AS total_doors,
       row_number() OVER (ORDER BY count(*) DESC, country_name NULLS LAST) AS fleet_rank
FROM doors_registry
GROUP BY country_name
