-- uses: valid_deliveries
SELECT sensor, "timestamp", co::FLOAT AS co, humidity::FLOAT AS humidity, light,
    lpg::FLOAT AS lpg, motion, smoke::FLOAT AS smoke, temp::FLOAT AS temp
FROM valid_deliveries
