"""Table definitions for the course-registration source and the star schema built from it.

Table and column names are Indonesian; see the glossary in the README.
"""

from starloom.sources.tables import TableSpec, partition_by_key_range

DEPARTMENTS = TableSpec("jurusan", jurusan_id="bigint", nama_jurusan="string")
ADVISORS = TableSpec("dosen_wali", id="bigint", nama="string", email="string")
STUDENTS = TableSpec(
    "mahasiswa",
    nrp="bigint",
    nama="string",
    email="string",
    jurusan_id="bigint",
    dosen_wali_id="bigint",
)
COURSES = TableSpec("mata_kuliah", kode_mata_kuliah="string", nama="string", sks="int")
SECTIONS = TableSpec(
    "kelas",
    id="bigint",
    kode_mata_kuliah="string",
    nama_kelas="string",
    dosen="string",
    kapasitas="int",
)
PLANS = TableSpec(
    "frs", id="bigint", nrp="bigint", semester="int", tanggal_disetujui="date"
)
LINES = TableSpec(
    "detail_frs", frs_id="bigint", kelas_id="bigint", action="string", tanggal="date"
)
DECISION_LOG = TableSpec(
    "log_frs", frs_id="bigint", status="string", tanggal="timestamp_ntz"
)
GRADES = TableSpec("nilai_mahasiswa", nrp="bigint", semester="int", nilai="double")
PAYMENTS = TableSpec("pembayaran", nrp="bigint", semester="int", tanggal_bayar="date")
CANCELLATIONS = TableSpec("pembatalan_frs", frs_id="bigint", tanggal_pengajuan="date")

SOURCE_TABLES = (
    DEPARTMENTS,
    ADVISORS,
    STUDENTS,
    COURSES,
    SECTIONS,
    PLANS,
    LINES,
    DECISION_LOG,
    GRADES,
    PAYMENTS,
    CANCELLATIONS,
)

# The event date column of each activity table.
DATE_COLUMNS = {
    PLANS: "tanggal_disetujui",
    PAYMENTS: "tanggal_bayar",
    LINES: "tanggal",
    CANCELLATIONS: "tanggal_pengajuan",
    DECISION_LOG: "tanggal",
}

ARCHIVE = TableSpec(
    "arsip_master",
    tanggal_ekstrak="date",
    tabel="string",
    dosen_wali_id="bigint",
    nrp="bigint",
    kelas_id="bigint",
    nama="string",
    email="string",
    jurusan_id="bigint",
    kode_mata_kuliah="string",
    nama_kelas="string",
    dosen="string",
    kapasitas="int",
)

# Raw activity records as delivered by the daily feeds, with event dates as strings.
DELIVERIES = TableSpec(
    "kiriman",
    tanggal_kirim="date",
    tabel="string",
    frs_id="bigint",
    nrp="bigint",
    tanggal="string",
)

# Partition expressions for tables keyed by plan or student. Student numbers are assumed to end in
# an eight-digit sequence number; other formats only make partition pruning less effective.
PLAN_PARTITION_EXPR = partition_by_key_range("frs_id")
STUDENT_PARTITION_EXPR = partition_by_key_range("nrp % 100000000")

DIM_ADVISOR = TableSpec(
    "dim_dosen_wali", dosen_wali_id="bigint", nama="string", email="string"
)
DIM_STUDENT = TableSpec(
    "dim_mahasiswa",
    mahasiswa_id="bigint",
    nrp="string",
    nama="string",
    email="string",
    nama_jurusan="string",
    nama_dosen_wali="string",
)
DIM_COURSE = TableSpec(
    "dim_mata_kuliah",
    mata_kuliah_id="bigint",
    kode_mata_kuliah="string",
    nama="string",
    sks="int",
    nama_kelas="string",
    dosen="string",
    kapasitas="int",
    row_effective_date="date",
    row_expiration_date="date",
    current_row_flag="string",
)
DIM_STATUS = TableSpec("dim_status", status_id="bigint", status="string")
DIM_ACTION = TableSpec(
    "dim_status_perubahan_kelas", status_perubahan_kelas_id="bigint", status="string"
)
DIM_DATE = TableSpec(
    "dim_waktu",
    waktu_id="bigint",
    tanggal="date",
    hari="string",
    bulan="string",
    tahun="int",
    semester_akademik="string",
)

# Date keys per fact table partition, covering roughly one year of the date dimension.
DAYS_PER_PARTITION = 256

FACT_ENROLMENT = TableSpec(
    "fact_pengambilan_kelas",
    pengambilan_kelas_id="bigint",
    mahasiswa_id="bigint",
    mata_kuliah_id="bigint",
    waktu_id="bigint",
    sks_diambil="int",
    ipk_terakhir="double",
    sudah_bayar_flag="int",
    is_drop="int",
).partitioned_by(f"waktu_id DIV {DAYS_PER_PARTITION}")
FACT_APPROVAL = TableSpec(
    "fact_persetujuan_frs",
    persetujuan_frs_id="bigint",
    mahasiswa_id="bigint",
    dosen_wali_id="bigint",
    waktu_persetujuan_id="bigint",
    is_frs_disetujui="int",
    jumlah_sks="bigint",
).partitioned_by(f"waktu_persetujuan_id DIV {DAYS_PER_PARTITION}")
FACT_CANCELLATION = TableSpec(
    "fact_pembatalan_frs",
    pembatalan_frs_id="bigint",
    mahasiswa_id="bigint",
    waktu_pengajuan_id="bigint",
    waktu_verifikasi_id="bigint",
    ipk_terakhir="double",
    lama_verifikasi_pembatalan="int",
).partitioned_by(f"waktu_pengajuan_id DIV {DAYS_PER_PARTITION}")
FACT_CHANGE = TableSpec(
    "fact_perubahan_kelas",
    perubahan_kelas_id="bigint",
    mata_kuliah_id="bigint",
    mahasiswa_id="bigint",
    status_perubahan_kelas_id="bigint",
    waktu_id="bigint",
    jumlah_drop="bigint",
    jumlah_add="bigint",
    sks_setelah_perubahan="bigint",
).partitioned_by(f"waktu_id DIV {DAYS_PER_PARTITION}")

# Star schema tables, keyed by the name of the load that populates each.
DIMENSIONS = {
    "dim_advisor": DIM_ADVISOR,
    "dim_student": DIM_STUDENT,
    "dim_course": DIM_COURSE,
    "dim_status": DIM_STATUS,
    "dim_action": DIM_ACTION,
    "dim_date": DIM_DATE,
}
FACTS = {
    "fact_enrolment": FACT_ENROLMENT,
    "fact_approval": FACT_APPROVAL,
    "fact_cancellation": FACT_CANCELLATION,
    "fact_change": FACT_CHANGE,
}
STAR_TABLES = DIMENSIONS | FACTS

# Maps each fact table foreign key to the dimension it references.
DIMENSION_BY_KEY = {
    "mahasiswa_id": "dim_student",
    "dosen_wali_id": "dim_advisor",
    "mata_kuliah_id": "dim_course",
    "status_perubahan_kelas_id": "dim_action",
    "waktu_id": "dim_date",
    "waktu_persetujuan_id": "dim_date",
    "waktu_pengajuan_id": "dim_date",
    "waktu_verifikasi_id": "dim_date",
}
